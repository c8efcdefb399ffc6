"""Ranked lexical search: the highest-scoring documents for each of many queries.

A document is a vector with the impact of each term, a query one with the terms' weights; the score is their product.
Vectors lie ordered by length, in buckets. The product is at most that of both lengths, so a bucket of short vectors
is passed over once a query has enough better documents. Within a bucket, the largest impacts that each term has there bound
what a query's common terms can add, so only documents with one of its other terms are looked at, and of those only the
ones whose own terms can still reach the score needed. They are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.llm.text import LOWER, WORD_BATCH_BYTES, by_bytes, flat, marked, span_hashes, spans
from outpost.session import scratch_path, ship_package

BEST = 50
#: Queries that are answered in one pass over the documents; their terms are held by every task.
QUERIES = 10_000
BUCKET = 4096
#: The longest vectors, which are searched first to learn what scores are needed.
FIRST = 20_000

_TERM = marked(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of the text that each is in."""
    data, starts = flat(texts)
    data = LOWER[data]
    begin, end, text = spans(starts, _TERM[data])
    return span_hashes(data, begin, end), text


class Queries:
    """The distinct terms of a block of queries, and each query's terms with their weights."""

    def __init__(self, texts: list[str | None]):
        found, query = _terms(pa.array(texts, pa.string()))
        self.terms, numbers = np.unique(found, return_inverse=True)
        pairs = np.unique(np.stack([query, numbers]), axis=1) if len(found) else np.zeros((2, 0), np.int64)
        self.of = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(texts))))

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of terms of each document, and which terms of queries it has how often."""
        for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
            found, text = _terms(batch.column("text"))
            number = np.searchsorted(self.terms, found)
            known = self.terms[np.minimum(number, len(self.terms) - 1)] == found if len(self.terms) else np.zeros(len(found), bool)
            pairs, times = np.unique(text[known] * max(len(self.terms), 1) + number[known], return_counts=True)
            at = np.searchsorted(pairs, np.arange(len(batch) + 1) * max(len(self.terms), 1)).astype(np.int32)
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(at), pa.array(values.astype(kind)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "length": np.bincount(text, minlength=len(batch)),
                                   "terms": lists(pairs % max(len(self.terms), 1), np.int32), "times": lists(times, np.int32)})

    def weigh(self, documents: int, length: int, holding: dict[int, int]) -> None:
        """Sets the weights from the number of documents with terms, of all their terms, and of documents by term."""
        self.documents, self.length = documents, length
        self.weights = np.array([int(1000 * log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(self.terms))], np.int64)
        self.lengths = np.array([np.sqrt(self.weights[own].sum()) for own in self.of])

    def impacts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The impact of each term of a document and the length of its vector, in which rare terms count more.

        The weight of a term is shared evenly between both vectors, so a query's length is the root of its weights.
        """
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            norm = 50 + 50 * batch.column("length").to_numpy() * self.documents // self.length
            impact = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, sizes))
            squares = np.bincount(np.repeat(np.arange(len(batch)), sizes), self.weights[terms] * impact.astype(float) ** 2, len(batch))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "size": np.sqrt(squares), "terms": batch.column("terms"),
                                   "impacts": pa.ListArray.from_arrays(batch.column("terms").offsets, pa.array(impact.astype(np.int32)))})

    def search(self, needed: np.ndarray, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Finds the ``best`` documents of a task for each query, as far as they score ``needed`` or more."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least = needed.copy()
            top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.of)
            for batch in batches:
                for start in range(0, len(batch), BUCKET):
                    self._search_bucket(batch.slice(start, BUCKET), least, top, best)
            yield pa.record_batch({"query": np.repeat(np.arange(len(top), dtype=np.int32), [len(ids) for ids, _ in top]),
                                   "doc_id": np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in top)]), "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s in top)])})
        return run

    def _search_bucket(self, bucket: pa.RecordBatch, least: np.ndarray, top: list, best: int) -> None:
        able = np.flatnonzero(self.lengths * bucket.column("size").to_numpy().max() * (1 + 1e-9) >= least)
        if not len(able):
            return
        ids = bucket.column("doc_id").to_numpy()
        terms, impacts = (bucket.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "impacts"))
        row = np.repeat(np.arange(len(bucket)), np.diff(bucket.column("terms").offsets.to_numpy()))
        order = np.argsort(terms, kind="stable")
        row, impacts = row[order], impacts[order]
        at = np.searchsorted(terms[order], np.arange(len(self.terms) + 1))
        held = np.flatnonzero(np.diff(at))
        most = np.zeros(len(self.terms), np.int64)
        most[held] = np.maximum.reduceat(impacts, at[held]) if len(held) else 0
        for q in able:
            own = self.of[q][most[self.of[q]] > 0]
            bound = self.weights[own] * most[own]
            own, bound = own[np.argsort(bound)], np.cumsum(np.sort(bound))
            # The terms up to here can't reach the needed score together.
            few = int(np.searchsorted(bound, least[q]))
            if few == len(own):
                continue
            score = np.zeros(len(bucket), np.int64)
            for k in range(len(own) - 1, -1, -1):
                a, b = at[own[k]], at[own[k] + 1]
                if k == few - 1:
                    reach = (score > 0) & (score + bound[k] >= least[q])
                    if not reach.any():
                        break
                if k < few:
                    hit = reach[row[a:b]]
                    score[row[a:b][hit]] += self.weights[own[k]] * impacts[a:b][hit]
                else:
                    score[row[a:b]] += self.weights[own[k]] * impacts[a:b]
            found = np.flatnonzero(score >= least[q])
            if len(found):
                docs, scores = np.append(top[q][0], ids[found]), np.append(top[q][1], score[found])
                kept = np.lexsort((docs, -scores))[:best]
                top[q] = docs[kept], scores[kept]
                if len(kept) == best:
                    least[q] = max(least[q], scores[kept[-1]])


def _answer(texts: DataFrame, block: list, best: int) -> DataFrame:
    """item_id, rank, doc_id and score for a block of (item_id, text)."""
    spark = texts.sparkSession
    queries = Queries([text for _, text in block])
    texts.mapInArrow(queries.vectors, "doc_id long, length long, terms array<int>, times array<int>").write.parquet(stored := scratch_path(spark, "vectors"))
    vectors = spark.read.parquet(stored)
    documents, length = vectors.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    queries.weigh(documents, length or 1, dict(zip(holding.column("term").to_pylist(), holding.column("count").to_pylist())))
    vectors.where("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", "length", "terms", "times") \
        .mapInArrow(queries.impacts, "doc_id long, size double, terms array<int>, impacts array<int>") \
        .sortWithinPartitions(F.desc("size")).write.parquet(ordered := scratch_path(spark, "impacts"))
    impacts = spark.read.parquet(ordered)

    found = "query int, doc_id long, score long"
    place = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "doc_id"))
    longest = impacts.orderBy(F.desc("size")).limit(FIRST).mapInArrow(queries.search(np.ones(len(block), np.int64), best), found)
    needed = np.ones(len(block), np.int64)
    for query, score in longest.withColumn("rank", place("query")).where(F.col("rank") == best).select("query", "score").collect():
        needed[query] = score
    # No shorter vector reaches any query's score, so their part of the files isn't read.
    least = float((needed / np.maximum(queries.lengths, 1e-9)).min()) * (1 - 1e-9)
    top = impacts.where(F.col("size") >= least).mapInArrow(queries.search(needed, best), found)
    ranked = top.withColumn("rank", place("query")).where(F.col("rank") <= best)
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id long")
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, best: int = BEST, at_once: int = QUERIES) -> DataFrame:
    """The ``best`` documents for each row of ``items`` by score, then doc_id: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters, in lower case, digits and characters beyond ASCII. Reads doc_id and text of ``documents``, and item_id
    and text of ``items``, whose equal rows count as one. Null texts have no terms; documents without an id count in
    the statistics alone. Documents that have none of an item's terms aren't returned, so an empty table gives an empty result.
    Items are read ``at_once`` at a time; each such block is one pass over the documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct().toLocalIterator()
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := [tuple(r) for r in islice(rows, at_once)]:
        answers = answers.unionByName(_answer(texts, block, best))
    return answers


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest to each ``benchmark`` item under ``root``."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
