"""Groups of documents that are copies of each other but for small edits.

A sketch of a document holds, for each of several random orders of its five-word shingles, the three smallest ones in the order in
which the text has them (order MinHash); repeated shingles are told apart by their occurrence. Unlike sets of shingles,
such sketches agree seldom if the same passages come in another order. Documents that share a sketch entry are candidates; a
banded alignment of the words of both decides, so each edit counts for the words that it changes and not for all
shingles around them.

Texts with the same words are one node from the start. Within a bucket of candidates all are compared with one
of them first, the one that shares most entries with others, which settles groups of copies at a few comparisons for
each document. What a bucket still holds in different groups is mostly texts around one common passage. Those are
compared whenever their rarest shingles leave it possible that they have eight tenths of all their shingles in common: two such texts
must share one of the rarest fifth of their shingles, in any fixed order of all, so no such pair is lost and a common passage alone makes none.
Short texts are all compared in this way, as a sketch of few shingles changes with any of them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm.components import connected
from outpost.llm.text import WORD_BATCH_BYTES, by_bytes, mixed, words_of_any_script
from outpost.session import reliable_checkpoint, scratch_path, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with 95 of 100 words in common have about 0.6 of their shingles in common. A sketch entry of them agrees with probability 0.6^3,
#: so 1 of 130 such pairs shares none of 20.
SMALLEST = 3
ORDERS = 20
#: Texts of up to so many shingles are short: they are all compared by their rarest shingles.
SHORT = 25
#: The share of common shingles from which that comparison misses no pair.
SHARED = 0.8
#: The share of its own shingles that a text has in common with a longer one if both have ``SHARED`` of all in common.
OF_SHORTER = 2 * SHARED / (1 + SHARED)
#: Shingles are counted in 2^22 slots: 4 MB.
SLOT_BITS = 22
#: One of so many texts tells which shingles are common. That only sets the order in which shingles are compared, so it loses no pair.
ORDERED_BY = 16

_DRAWN = np.random.default_rng(5)
_FACTORS = _DRAWN.integers(1, 2**63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAWN.integers(0, 2**63, ORDERS, np.uint64)
_PLACE = _DRAWN.integers(1, 2**63, max(SHINGLE_WORDS, SMALLEST), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is a single shingle."""
    n = len(word_hashes)
    if n < SHINGLE_WORDS:
        return mixed((word_hashes * _PLACE[:n]).sum(keepdims=True)) if n else word_hashes
    return mixed(sum(word_hashes[i:n - SHINGLE_WORDS + 1 + i] * _PLACE[i] for i in range(SHINGLE_WORDS)))


def labelled(marks: np.ndarray) -> np.ndarray:
    """The shingles with their second, third, ... occurrences made different."""
    by_value = np.argsort(marks, kind="stable")
    ordered = marks[by_value]
    again = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if not len(again):
        return marks
    first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1]), np.arange(len(ordered)), 0))
    out = marks.copy()
    out[by_value[again]] = mixed(ordered[again] + (again - first[again]).astype(np.uint64))
    return out


def sketch(marks: np.ndarray) -> np.ndarray:
    """For each random order, a hash of the smallest shingles as they follow one another in the text."""
    if len(marks) <= SMALLEST:
        return np.repeat((marks * _PLACE[:len(marks)]).sum(keepdims=True), ORDERS)
    out, at_once = [], max(1, (1 << 20) // len(marks))
    for i in range(0, ORDERS, at_once):
        drawn = (marks ^ _SHIFTS[i:i + at_once, None]) * _FACTORS[i:i + at_once, None]
        chosen = np.sort(np.argpartition(drawn, SMALLEST, axis=1)[:, :SMALLEST], axis=1)
        out.append((marks[chosen] * _PLACE[:SMALLEST]).sum(axis=1))
    return np.concatenate(out)


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, at = words_of_any_script(texts)
    return (hashes[a:b] for a, b in zip(at[:-1], at[1:]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
        digests, entries, sizes = [], [], []
        for text, own in zip(batch.column("text"), _word_hashes(batch.column("text"))):
            digests.append(hashlib.blake2b(own.tobytes() or (text.as_py() or "").encode(), digest_size=16).digest())
            marks = labelled(shingles(own))
            entries.append(sketch(marks).view(np.int64) if len(own) else np.zeros(0, np.int64))
            sizes.append(len(marks))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": pa.array(digests, pa.binary()), "entries": pa.array(entries, pa.list_(pa.int64())), "size": pa.array(sizes, pa.int64())})


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The words that an alignment of both sequences matches, over all of both; 0.0 if that is below ``least``.

    The longest common subsequence within the band that holds every alignment of the wanted similarity,
    a row at a time as one long integer.
    """
    both = len(a) + len(b)
    needed = least / (1 + least) * both
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    same = 0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short:][::-1] != b[len(b) - short:][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    same = head + tail
    if len(a) and len(b):
        band = int(both - 2 * needed) + 1
        where: dict[int, int] = defaultdict(int)
        for i, x in enumerate(a.tolist()):
            where[x] |= 1 << i
        row = everything = (1 << len(a)) - 1
        window = (1 << (2 * band + 1)) - 1
        for j, x in enumerate(b.tolist()):
            if x in where:
                near = window << (j - band) if j >= band else window >> (band - j)
                match = row & where[x] & near
                row = (row + match | row - match) & everything
        same += len(a) - row.bit_count()
    found = same / (both - same) if both else 1.0
    return found if found >= least - 1e-9 else 0.0


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(by_bytes(batches, "text_a", WORD_BATCH_BYTES), "text_b", WORD_BATCH_BYTES):
        a, b = (_word_hashes(batch.column(c)) for c in ("text_a", "text_b"))
        linked = [similarity(x, y) > 0 for x, y in zip(a, b)]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _slots(marks: np.ndarray) -> np.ndarray:
    return (marks >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _rare_first(marks: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The places of the shingles, rare ones first, that may be the first one that a text shares with a similar one."""
    return np.lexsort((marks, ranks[_slots(marks)]))[:int(len(marks) - SHARED * len(marks) + 1e-6) + 1]


def _slots_of_components(batches: Iterator[pa.RecordBatch], ranks: np.ndarray | None = None, rarest: bool = False, taken: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """For each slot of a batch's shingles their number, and the smallest and largest component that has one.

    With ``ranks``, only the rare shingles of each text count; with ``rarest``, only those that may be the first one that it
    shares with a longer text; with ``taken``, only the others, and of them those whose slot is marked there.
    """
    def chosen(own: np.ndarray) -> np.ndarray:
        if ranks is None:
            return _slots(own)
        slots, n = _slots(own[_rare_first(own, ranks)]), int(len(own) - OF_SHORTER * len(own) + 1e-6) + 1
        return slots[:n] if rarest else slots if taken is None else slots[n:][taken[slots[n:]]]

    for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
        slots = [chosen(labelled(shingles(own))) for own in _word_hashes(batch.column("text"))]
        texts = pa.array(np.repeat(np.arange(len(slots)), [len(x) for x in slots]))
        rows = pa.table({"slot": np.concatenate([*slots, np.zeros(0, np.int32)]), "component": batch.column("component").take(texts)})
        found = rows.group_by("slot").aggregate([("component", "count"), ("component", "min"), ("component", "max")])
        yield from found.select(["slot", "component_count", "component_min", "component_max"]).rename_columns(["slot", "n", "x", "y"]).combine_chunks().to_batches()


def _rare_shingles(ranks: np.ndarray, met: np.ndarray):
    """The rare shingles of each text whose slot is marked in ``met``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
            texts, sizes, follow, chosen = [], [], [], [np.zeros(0, np.uint64)]
            for i, own in enumerate(_word_hashes(batch.column("text"))):
                marks = labelled(shingles(own))
                first, n = marks[_rare_first(marks, ranks)], len(marks)
                places = np.flatnonzero(met[_slots(first)])
                texts += [i] * len(places)
                sizes += [n] * len(places)
                follow += (n - places).tolist()
                chosen.append(first[places])
            rows = batch.select(["doc_id", "component"]).take(pa.array(texts, pa.int64()))
            yield pa.record_batch({"shingle": np.concatenate(chosen).view(np.int64), "doc_id": rows.column("doc_id"), "component": rows.column("component"),
                                   "size": pa.array(sizes, pa.int64()), "follow": pa.array(follow, pa.int64())})
    return run


def _met(rare: DataFrame) -> DataFrame:
    """Each short row of ``rare`` with the rows of other texts at its shingle, but for pairs within the shingle's largest component.

    Those pairs are linked already, and as many as the square of a group's size.
    """
    largest = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle") \
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1").drop("components")
    rows = reliable_checkpoint(rare.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest")).drop("largest"))
    short = rows.where("short").select("shingle", "inside", *(F.col(c).alias(f"short_{c}") for c in ("doc_id", "component", "size", "follow")))
    outside = short.where("NOT inside").drop("inside").join(rows.drop("inside", "short"), "shingle")
    return outside.unionByName(short.where("inside").drop("inside").join(rows.where("NOT inside").drop("inside", "short"), "shingle"))


def _possible_pairs(texts: DataFrame) -> DataFrame:
    """Pairs a, b of ``texts`` (doc_id, component, text) from different components that may be similar.

    Shingles are ordered from rare to common. If two texts have a share of ``SHARED`` of all their shingles in common, as many as
    that takes follow the first one that they share, itself included, in both of them. Any order will do that is the same for
    all texts, so shingles are counted in some of the texts, by slots of their hashes: a table of fixed size, however many there are,
    by which each text finds its own rare ones. The shorter text of a pair has the shared one among its rarest, so these are gathered
    first, and then only what other texts have in the same slots. Slots whose rare shingles are all in one component pair with nothing.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"slot int, n long, x {kind}, y {kind}"
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDERED_BY)) == 0)
    counted = some.mapInArrow(_slots_of_components, columns).groupBy("slot").agg((1 + F.floor(4 * F.log2(F.sum("n")))).cast("short").alias("rank")).toArrow()
    ranks = np.zeros(1 << SLOT_BITS, np.uint8)
    ranks[counted["slot"].to_numpy()] = counted["rank"].to_numpy()

    def marked(slots: DataFrame) -> np.ndarray:
        out = np.zeros(1 << SLOT_BITS, bool)
        out[slots.select("slot").toArrow()["slot"].to_numpy()] = True
        return out

    bounds = lambda slots: slots.groupBy("slot").agg(F.min("x").alias("x"), F.max("y").alias("y"))
    rarest = reliable_checkpoint(bounds(texts.mapInArrow(lambda batches: _slots_of_components(batches, ranks, rarest=True), columns)))
    taken = marked(rarest)
    others = texts.mapInArrow(lambda batches: _slots_of_components(batches, ranks, taken=taken), columns)
    met = marked(bounds(rarest.unionByName(others.select("slot", "x", "y"))).where("x < y"))
    needed = SHARED / (1 + SHARED)
    rare = reliable_checkpoint(texts.mapInArrow(_rare_shingles(ranks, met), f"shingle long, doc_id {kind}, component {kind}, size long, follow long")
                               .withColumn("short", F.col("follow") >= OF_SHORTER * F.col("size") - 1e-6))
    both = _met(rare).where("component <> short_component AND (short_size < size OR short_size = size AND short_doc_id < doc_id)")
    return both.where(F.least("follow", "short_follow") >= needed * (F.col("size") + F.col("short_size")) - 1e-6) \
        .select(F.least("doc_id", "short_doc_id").alias("a"), F.greatest("doc_id", "short_doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among the copies that a document is linked to, for every row.

    Reads doc_id (integers) and text alone. Rows with one id count as one document. Texts that are equal, or
    equal but for case, punctuation and spacing, are always linked; so are null and empty texts, and texts
    without words only if they are equal. A document without a copy is its own class. A null id
    takes the class of its text, null if no other row has it. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketched = reliable_checkpoint(texts.mapInArrow(_sketches, f"doc_id {kind}, digest binary, entries array<long>, size long"))
    same = sketched.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    distinct = sketched.join(same, "digest").where("doc_id = first")
    short = reliable_checkpoint(distinct.where(F.col("size").between(1, SHORT)).select("doc_id").distinct())
    entries = distinct.select("doc_id", F.posexplode("entries").alias("bucket", "entry")).distinct()
    shared = entries.groupBy("bucket", "entry").agg(F.count("*").alias("n")).where("n > 1")
    found = entries.join(shared, ["bucket", "entry"])
    members = reliable_checkpoint(found.join(found.groupBy("doc_id").agg(F.sum("n").alias("fullness")), "doc_id").drop("n"))

    # Texts are moved by doc_id once; only short ones and those with a bucket in common with another are needed again.
    texts.join(members.select("doc_id").unionByName(short).distinct(), "doc_id", "left_semi").write.parquet(stored := scratch_path(spark, "near-duplicates"))
    candidates = spark.read.parquet(stored)
    text_of = lambda side: candidates.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    aligned = lambda pairs: reliable_checkpoint(pairs.join(text_of("a"), "a").join(text_of("b"), "b")
                                                .select("a", "b", "text_a", "text_b").mapInArrow(_aligned, f"a {kind}, b {kind}"))

    # The text that most others resemble is in the fullest buckets; it is the one to compare with first.
    chosen = members.groupBy("bucket", "entry").agg(F.max(F.struct("fullness", (-F.col("doc_id")).alias("first"))).alias("other"))
    chosen = chosen.select("bucket", "entry", (-F.col("other.first")).alias("other"))
    groups = connected(aligned(members.join(chosen, ["bucket", "entry"]).where("doc_id <> other")
                               .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()))
    # The chosen ones have met their whole buckets; a bucket in which all others are one group is done.
    with_group = lambda rows: rows.join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = with_group(members.join(chosen.withColumnRenamed("other", "doc_id"), ["bucket", "entry", "doc_id"], "left_anti"))
    several = rest.groupBy("bucket", "entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_ones = reliable_checkpoint(rest.join(several, ["bucket", "entry"]).select("doc_id", "component").unionByName(with_group(short)).distinct())
    groups = connected(groups.toDF("a", "b").unionByName(aligned(_possible_pairs(candidates.join(open_ones, "doc_id").select("doc_id", "component", "text")))))
    named = same.join(groups, same["first"] == groups["node"], "left").select("digest", F.coalesce("component", "first").alias("class_id"))
    return sketched.select("doc_id", "digest").join(named, "digest", "left").select("doc_id", "class_id")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each of the ``documents`` under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
