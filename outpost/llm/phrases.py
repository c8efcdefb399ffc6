"""Collocations: phrases of two to four words that come together more often than their parts alone suggest.

Phrases are counted level by level, as a frequent phrase has frequent parts only. Words are 64-bit numbers, and runs of
them are counted without loss in quotient filters that tasks build and merge. A sieve of fixed size tells the next level
which runs can't be frequent; what it lets through by mistake is counted and dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.llm.quotients import QUOTIENTS, count_keys, passes, permuted, sieve
from outpost.llm.text import LOWER, WORD_BATCH_BYTES, by_bytes, flat, marked, mixed, span_hashes, spans
from outpost.session import scratch_path, ship_package

LONGEST = 4
FREQUENT = 30
#: A phrase goes if a longer one around it has this percentage of its occurrences.
COVERED = 80
PHRASES = 2000
#: Characters of text whose runs of words one task merges.
MERGED = 16 << 20

_STOP = marked(b".,;:!?\n\x0b\x0c\r")
_BETWEEN = _STOP | marked(b" \t")


def _word_runs(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case, each word's begin, end and text, its number, and the number of the piece that it is in."""
    data, starts = flat(batch.column("text"))
    data = LOWER[data]
    begin, end, text = spans(starts, ~_BETWEEN[data])
    lang = batch.column("lang").dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(name, seed) for name in lang.dictionary.to_pylist()], np.uint64)
    ids = mixed(span_hashes(data, begin, end, seed) + names[lang.indices.to_numpy()][text]) | np.uint64(1)
    return data, begin, end, text, ids, np.cumsum(_STOP[data])[begin] + text if len(begin) else text


def _frequent_words(texts: DataFrame, seed: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts (id, lang, word, n) of all words, and of the ids that several words share and that are frequent."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
            data, begin, end, text, ids, _ = _word_runs(batch, seed)
            again = span_hashes(data, begin, end, seed + 1)
            order = np.argsort(ids, kind="stable")
            at = np.flatnonzero(np.append(True, (np.diff(ids[order]) != 0) | (np.diff(again[order]) != 0))) if len(ids) else order
            raw, first = data.tobytes(), order[at]
            found = pa.array([raw[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())], pa.binary())
            yield pa.record_batch({"id": ids[first].view(np.int64), "lang": batch.column("lang").take(pa.array(text[first])).cast(pa.string()),
                                   "word": pc.cast(found, pa.string()), "n": np.diff(np.append(at, len(ids)))})

    counts = texts.mapInArrow(counted, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    counts.write.parquet(stored := scratch_path(texts.sparkSession, "words"))
    words = texts.sparkSession.read.parquet(stored)
    return words, words.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n")).where((F.col("words") > 1) & (F.col("n") >= least))


def _runs(seed: int, known: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.RecordBatch], np.ndarray]:
    def keys(batch: pa.RecordBatch) -> np.ndarray:
        *_, ids, piece = _word_runs(batch, seed)
        return known(ids, piece)
    return keys


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases (key, a) with the lowest score of their cuts, and l and r of that cut."""
    part = lambda name, side: counts.where(F.size("key") < LONGEST).select(F.col("key").alias(side), F.col("a").alias(name))
    cut = counts.where(F.size("key") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("key") - 1)))
    cut = cut.withColumn("left", F.slice("key", F.lit(1), F.col("k"))).withColumn("right", F.slice("key", F.col("k") + 1, F.size("key")))
    both = cut.join(part("l", "left"), "left").join(part("r", "right"), "right")
    exact = both.withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(38,0)) * CAST(a AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))"))
    return exact.groupBy("key", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("key", "a", "cut.score", "cut.l", "cut.r")


def _parts(key: str) -> Column:
    """All shorter phrases of two words and more within ``key``."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(key) - 1), lambda n: F.transform(F.sequence(F.lit(1), F.size(key) - n + 1), lambda i: F.slice(key, i, n))))


def collocations(documents: DataFrame, most: int = PHRASES, least: int = FREQUENT, covered: int = COVERED) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are runs without spaces and ``.,;:!?``, and these signs and line ends end a phrase. ``a`` counts a phrase; it is
    cut where that gives the lowest score 2000000 * a / (l + r) from the counts of both parts; n counts all words. Phrases that occur
    fewer than ``least`` times are left out, as are those that mostly occur within a longer one. Reads text (null:
    empty) and lang (null: ``und``) alone; repeated rows count each time. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    for seed in count():
        words, shared = _frequent_words(texts, seed, least)
        if shared.isEmpty():
            break
    characters = words.agg(F.sum((F.octet_length("word") + 1) * F.col("n"))).first()[0] or 0
    parts = int(np.clip(characters // MERGED, 16, QUOTIENTS))
    frequent = words.where(F.col("n") >= least)
    context = spark.sparkContext

    one = context.broadcast(sieve(frequent.select(F.col("id").alias("mark"))))

    def pairs(ids: np.ndarray, piece: np.ndarray) -> np.ndarray:
        known = passes(one.value, ids)
        at = np.flatnonzero(known[:-1] & known[1:] & (piece[:-1] == piece[1:]))
        return np.stack([ids[at], ids[at + 1]])

    def stored(found: DataFrame) -> DataFrame:
        found.write.parquet(out := scratch_path(spark, "phrases"))
        return spark.read.parquet(out)

    two = stored(count_keys(texts, _runs(seed, pairs), 2, parts, least))
    sifted = context.broadcast(sieve(two))

    def longer(ids: np.ndarray, piece: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(piece[:-1] == piece[1:])
        known = np.zeros(len(ids) + 2, bool)
        known[at] = passes(sifted.value, permuted(np.stack([ids[at], ids[at + 1]]))[0])
        three = np.flatnonzero(known[:-1] & known[1:])
        four = three[known[three + 2]] if len(three) else three
        return np.concatenate([np.stack([ids[three], ids[three + 1], ids[three + 2], np.zeros(len(three), np.uint64)]), np.stack([ids[four + i] for i in range(LONGEST)])], axis=1)

    rest = stored(count_keys(texts, _runs(seed, longer), LONGEST, parts, least))
    counts = frequent.select(F.array("id").alias("key"), F.col("n").alias("a")) \
        .unionByName(two.unionByName(rest).select(F.filter("key", lambda i: i != 0).alias("key"), F.col("n").alias("a")))
    around = counts.where(F.size("key") > 2).select(F.explode(_parts("key")).alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    kept = _scored(counts).join(around, "key", "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * covered))

    # Only phrases that can be among the first are spelled out.
    named = kept.withColumn("id", F.col("key")[0]).join(frequent.select("id", "lang"), "id")
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    first = named.withColumn("place", place).where(F.col("place") <= most)
    spelled = first.select("lang", "key", "a", "l", "r", "score", F.posexplode("key").alias("at", "id")).join(frequent.select("id", "word"), "id") \
        .groupBy("lang", "key", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")) \
        .withColumn("phrase", F.array_join(F.col("words.word"), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(total, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` under ``root``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
