"""Removes passages that a document has in common with one before it, by suffix automata of shards of the corpus.

Every run of 13 words (a window) is known by its anchor, the smallest hash among its runs of five words, so equal windows have
equal anchors. Where an anchor comes once in the whole corpus, no window is repeated; a sieve of fixed size tells in one pass which
places those are. What is left is cut into segments of windows with one anchor and dealt out by anchor, so all that can match meets
in one shard of bounded size. There each segment is streamed through the suffix automaton of those of earlier documents: where
the match is 13 words or longer, the window is a repetition. Equal segments, however many documents have them, are one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm.quotients import QUOTIENTS, count_keys, passes, permuted, sieve
from outpost.llm.text import WORD_BATCH_BYTES, by_bytes, flat, marked, mixed, span_hashes, spans
from outpost.session import scratch_path, ship_package

WINDOW = 13
ANCHOR = 5
#: Windows of a segment at most; the removed ones are bits of one integer.
SEGMENT = 62
#: Segments of one shard, on average. An anchor with more segments than ``CROWDED`` is replaced by the windows' own hashes.
SHARD = 8_000
CROWDED = 8_000
#: Characters of text whose anchors one task merges.
MERGED = 64 << 20
LAST = 2**63 - 1

_SPACE = marked(b" \t\n\x0b\x0c\r")
_PLACE = np.random.default_rng(13).integers(1, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


class Automaton:
    """The suffix automaton of sequences of words that are added in the order of their documents."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [LAST]

    def _state(self, length: int, ways: dict, link: int, first: int) -> int:
        self.next.append(ways)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _divided(self, state: int, word: bytes, old: int) -> int:
        """``old``, or a copy of it for the sequences that are one longer than those of ``state``."""
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.next[old].copy(), self.link[old], self.first[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[bytes], document: int) -> None:
        ways, link, last = self.next, self.link, 0
        for word in words:
            if word in ways[last]:
                last = self._divided(last, word, ways[last][word])
                continue
            state, new = last, self._state(self.length[last] + 1, {}, 0, document)
            while state >= 0 and word not in ways[state]:
                ways[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = self._divided(state, word, ways[state][word])
            last = new

    def repeated(self, words: list[bytes], document: int, least: int = WINDOW) -> list[int]:
        """Where runs of ``least`` words start that an earlier document than ``document`` has."""
        ways, link, lengths, found, state, length = self.next, self.link, self.length, [], 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in ways[state]:
                state = link[state]
                length = lengths[state]
            if word in ways[state]:
                state, length = ways[state][word], length + 1
                # Only the last ``least`` words matter, so the state of longer runs is left for that of these.
                while lengths[link[state]] >= least:
                    state = link[state]
                length = min(length, lengths[state])
                if length >= least and self.first[state] < document:
                    found.append(end - least)
        return found


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The words' begin, end and text, their hashes, where windows start, and the windows' anchors."""
    data, starts = flat(batch.column("text"))
    begin, end, text = spans(starts, ~_SPACE[data])
    words = span_hashes(data, begin, end)
    if len(words) < WINDOW:
        return begin, end, text, words, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(words) - ANCHOR + 1
    runs = mixed(sum(words[i:n + i] * _PLACE[i] for i in range(ANCHOR)))
    least, width = runs, 1
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        least, width = np.minimum(least[:len(least) - step], least[step:]), width + step
    at = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:])
    return begin, end, text, words, at, least[at]


def _changes(at: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which windows begin a run of neighbours with one anchor."""
    return np.append(True, (np.diff(at) != 1) | (anchors[1:] != anchors[:-1]))[:len(at)]


def _anchors(batch: pa.RecordBatch) -> np.ndarray:
    *_, at, anchors = _windows(batch)
    return anchors[_changes(at, anchors)][None]


def _removed(shard: pa.Table) -> pa.Table:
    """For each segment of a shard, the windows that its first document has from an earlier one, as bits."""
    automaton, bits = Automaton(), []
    shard = shard.sort_by([("first", "ascending"), ("anchor", "ascending"), ("segment", "ascending")])
    waiting: list[tuple[list[bytes], int]] = []
    for segment, document in zip(shard.column("segment").to_pylist(), shard.column("first").to_pylist()):
        if waiting and waiting[0][1] != document:
            for own, earlier in waiting:
                automaton.add(own, earlier)
            waiting = []
        words = segment.split()
        bits.append(sum(1 << i for i in automaton.repeated(words, document)))
        waiting.append((words, document))
    return shard.select(["anchor", "digest", "first"]).append_column("bits", pa.array(bits, pa.int64()))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """place, digest and at, a list of (start, bits): the windows of each of ``texts`` (place, digest, text) that a text with a smaller place has."""
    spark = texts.sparkSession
    characters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = count_keys(texts.select("text"), _anchors, 1, int(np.clip(characters // MERGED, 16, QUOTIENTS)), 2)
    counts.select("mark", "n").write.parquet(stored := scratch_path(spark, "anchors"))
    several = spark.read.parquet(stored)
    shared, crowded = (spark.sparkContext.broadcast(sieve(several.where(F.col("n") >= n))) for n in (2, CROWDED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
            begin, end, text, words, at, anchors = _windows(batch)
            marks = permuted(anchors[None])[0]
            known = passes(shared.value, marks)
            at, anchors, marks = at[known], anchors[known], marks[known]
            full = passes(crowded.value, marks)
            anchors[full] = mixed(sum((words[at[full] + i] * _PLACE[i] for i in range(WINDOW)), np.zeros(full.sum(), np.uint64)))
            new = np.flatnonzero(_changes(at, anchors))
            sizes = np.diff(np.append(new, len(at)))
            more = -(-sizes // SEGMENT)
            first = np.repeat(new, more) + SEGMENT * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
            sizes = np.diff(np.append(first, len(at)))
            raw, a, b = flat(batch.column("text"))[0].tobytes(), begin[at[first]].tolist(), end[at[first] + sizes + WINDOW - 2].tolist()
            own = text[at[first]]
            rows = batch.select(["place", "digest"]).take(pa.array(own))
            segments = [raw[i:j] for i, j in zip(a, b)]
            places, least = rows.column("place").to_pylist(), {}
            for segment, place in zip(segments, places):
                least[segment] = min(place, least.get(segment, LAST))
            # The text goes along once for each batch, with the smallest place that has it there.
            once = [s if least.get(s) == p and least.pop(s, None) is not None else None for s, p in zip(segments, places)]
            yield pa.record_batch({"place": rows.column("place"), "text_digest": rows.column("digest"), "start": at[first] - np.searchsorted(text, own), "windows": sizes.astype(np.int32),
                                   "anchor": anchors[first].view(np.int64), "digest": pa.array([xxhash.xxh64_intdigest(s) for s in segments], pa.uint64()).view(pa.int64()), "segment": pa.array(once, pa.binary())})

    texts.mapInArrow(cut, "place long, text_digest long, start long, windows int, anchor long, digest long, segment binary") \
        .write.option("compression", "zstd").parquet(stored := scratch_path(spark, "segments"))
    segments = spark.read.parquet(stored)
    shards = max(1, segments.count() // SHARD)
    dealt = segments.where("segment IS NOT NULL").select(F.pmod("anchor", F.lit(shards)).alias("shard"), "anchor", "digest", "segment", "place").repartition("shard")
    judged = dealt.groupBy("shard", "anchor", "digest", "segment").agg(F.min("place").alias("first")) \
        .groupBy("shard").applyInArrow(_removed, "anchor long, digest long, first long, bits long")
    every = F.expr("shiftleft(1L, windows) - 1")
    bits = F.when(F.col("place") > F.col("first"), every).otherwise(F.col("bits"))
    return segments.drop("segment").join(judged, ["anchor", "digest"]).withColumn("bits", bits).where("bits <> 0") \
        .groupBy("place", F.col("text_digest").alias("digest")).agg(F.collect_set(F.struct("start", "bits")).alias("at"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
        sizes, gone, kept = [], [], []
        for text, at in zip(batch.column("text"), batch.column("at").to_pylist()):
            words = text.as_py().encode().split()
            stay = np.ones(len(words), bool)
            for x in at or ():
                for i in range(x["bits"].bit_length()):
                    if x["bits"] >> i & 1:
                        stay[x["start"] + i:x["start"] + i + WINDOW] = False
            sizes.append(len(words))
            gone.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if not gone[-1] else [w for w, s in zip(words, stay.tolist()) if s]).decode())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words that stay joined by one space, for every row of ``documents``.

    A word goes if one of the runs of 13 words around it also starts in a document with a smaller doc_id (an integer). Words are runs of
    characters other than ASCII white space. Reads doc_id and text (null: empty) alone. Rows with one id don't count as
    repetitions of each other; a row without an id comes after all others. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("place", F.coalesce("doc_id", F.lit(LAST))).withColumn("digest", F.xxhash64("text"))
    repeated_windows(texts.select("place", "digest", "text")).write.parquet(stored := scratch_path(documents.sparkSession, "repeats"))
    found = documents.sparkSession.read.parquet(stored)
    # Only texts that lose words are moved, and those few that the sieve takes for them.
    losing = documents.sparkSession.sparkContext.broadcast(sieve(found.select(F.xxhash64("place").alias("mark"))))

    def those(lose: bool) -> DataFrame:
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(losing.value, batch.column("mark").to_numpy().view(np.uint64)) == lose))
        return texts.withColumn("mark", F.xxhash64("place")).mapInArrow(chosen, "doc_id long, text string, place long, digest long, mark long")

    whole = those(False).select("doc_id", "text", F.lit(None).cast(found.schema["at"].dataType).alias("at"))
    return those(True).join(found, ["place", "digest"], "left").select("doc_id", "text", "at").unionByName(whole) \
        .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each of the ``documents`` under ``root``, by its number of words and a hash."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
