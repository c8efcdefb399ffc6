"""Scores how far a document is worth training on, from statistics of its whole text.

The statistics are about characters, words, repetition and lines, with none about the language, the source or the
identity of a document. Boosted trees are fitted to labelled documents and applied wherever documents lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm import boosting
from outpost.llm.text import by_bytes, flat, words
from outpost.session import ship_package

#: Labelled documents to learn from at most, drawn by a hash of their ids.
LEARNED = 20_000

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"'\"()-", b"|/\\<>{}[]=_~^`", b"#$%&*+@", bytes(range(128, 256)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for judging models: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[at])


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; all 0 for null and empty ones."""
    data, starts = flat(texts)
    size = np.diff(starts)
    share = lambda part, of: part / np.maximum(of, 1)
    out = [np.log1p(size)]
    for group in _GROUPS:
        within = np.zeros(256, np.uint8)
        within[list(group)] = 1
        out.append(share(_sums(within[data], starts), size))
    distinct, codes, at = words(texts)
    number: dict[bytes, int] = {}
    same = np.fromiter((number.setdefault(w, len(number)) for w in distinct), np.int64, len(distinct))[codes]
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))[codes]
    n = np.diff(at)
    text = np.repeat(np.arange(len(n)), n)
    new = np.zeros(len(text), bool)
    new[np.unique(text * (len(number) + 1) + same, return_index=True)[1]] = True
    again = np.zeros(len(text), bool)
    again[1:] = (same[1:] == same[:-1]) & (text[1:] == text[:-1])
    pairs = np.zeros(len(text), bool)
    if len(text):
        follow = np.append(same[1:], 0)
        order = np.lexsort((follow, same, text))
        alike = (text[order][1:] == text[order][:-1]) & (same[order][1:] == same[order][:-1]) & (follow[order][1:] == follow[order][:-1])
        pairs[order[1:][alike]] = True
    shown = np.zeros(len(data), bool)  # a visible character that isn't a letter, a digit or the same as before
    shown[1:] = (data[1:] == data[:-1]) & (data[1:] > 32)
    out += [np.log1p(n), share(_sums(lengths, at), n), share(_sums(lengths**2, at), n), share(_sums(new, at), n), share(_sums(again, at), n), share(_sums(pairs, at), n),
            share(_sums(shown, starts), size), share(size, 1 + _sums(data == 10, starts))]
    return np.stack(out, axis=1) * (size > 0)[:, None]


def learn(documents: DataFrame, labels: DataFrame, at_most: int = LEARNED) -> boosting.Trees:
    """Trees fitted to the ``quality`` of at most ``at_most`` labelled documents that aren't held out."""
    ship_package(documents.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield pa.record_batch({"quality": batch.column("quality"), "x": pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))})

    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id") \
        .select("text", "quality").mapInArrow(measured, "quality int, x array<double>").toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))
    order = np.lexsort(x.T)  # the same trees whatever order the rows come in
    return boosting.fit(x[order], rows.column("quality").to_numpy()[order])


def with_quality(documents: DataFrame, trees: boosting.Trees, score: str = "score") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, higher for better texts. A column of that name is replaced."""
    spark = documents.sparkSession
    ship_package(spark)
    shared, rest = spark.sparkContext.broadcast(trees), documents.drop(score)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(statistics(batch.column("text"))))], names=[*batch.schema.names, score])

    return rest.mapInArrow(scored, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rest.schema)}, `{score}` double")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents``, learned from ``labels`` (doc_id, quality 0 or 1).

    Other columns aren't read. Null and empty texts get the score of a text with nothing in it. Labels that are null or
    name no document are passed over, and repeated ones count once, a 1 before a 0; without any label all scores are 0.5.
    """
    scored = with_quality(documents.select("doc_id", F.col("text").cast("string").alias("text")), learn(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the ``documents`` under ``root``, learned from its ``labels``."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
