"""Packing token pieces into sequences of fixed length with as few sequences as possible.

The fills are chosen over the *counts* of pieces by length, of which there are at most as many as the
sequence has tokens, however large the corpus. From the longest length down, the gap that a piece leaves
is looked up among the available lengths, then among sums of two and of three of them; combinations that
fill it exactly are taken as often as the counts allow. What is left is packed best-fit, longest first.
The pieces are then numbered within their length and take the places planned for that number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outpost.llm.text import by_bytes
from outpost.llm.tokens import encoder, tokenizer_file
from outpost.operators.ordering import sequence_number
from outpost.session import reliable_checkpoint, ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0

Fill = tuple[tuple[int, ...], int]


def _complement(gap: int, free: np.ndarray, pairs: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, larger ones first; ``pairs``: bits of all sums of two."""
    if free[gap]:
        return (gap,)

    def two(rest: int) -> tuple[int, int] | None:
        a = np.arange((rest + 1) // 2, rest)
        fits = np.flatnonzero((free[a] > 0) & (free[rest - a] > (a == rest - a)))
        return (int(a[fits[-1]]), rest - int(a[fits[-1]])) if len(fits) else None

    if pairs >> gap & 1 and (found := two(gap)):
        return found
    for a in np.flatnonzero(free[:gap])[::-1].tolist():
        if pairs >> (gap - a) & 1:
            free[a] -= 1
            found = two(gap - a)
            free[a] += 1
            if found:
                return (a, *found)
    return None


def plan_fills(counts: dict[int, int], capacity: int) -> list[Fill]:
    """(lengths of the pieces of a sequence, number of such sequences) that use every counted piece once."""
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] += n
    fills: list[Fill] = [((capacity,), int(free[capacity]))] if free[capacity] else []
    free[capacity] = 0

    def sums() -> int:
        there = [int(x) for x in np.flatnonzero(free)]
        bits = sum(1 << x for x in there)
        out = 0
        for x in there:
            out |= bits << x
        return out

    left: dict[int, int] = {}
    pairs = sums()
    for length in range(capacity - 1, 0, -1):
        while free[length]:
            free[length] -= 1
            found = _complement(capacity - length, free, pairs)
            free[length] += 1
            if not found:
                left[length] = int(free[length])
                free[length] = 0
                pairs = sums()
                break
            uses = np.bincount((length, *found))
            copies = int(min(free[x] // uses[x] for x in {length, *found}))
            fills.append(((length, *found), copies))
            for x in (length, *found):
                free[x] -= copies
            if not all(free[x] for x in {length, *found}):
                pairs = sums()

    open_: dict[int, list[Fill]] = defaultdict(list)  # by the gap that is left
    for length, n in sorted(left.items(), reverse=True):
        while n:
            gap = min((g for g, there in open_.items() if g >= length and there), default=None)
            if gap is None:
                each = min(capacity // length, n)
                open_[capacity - each * length].append(((length,) * each, n // each))
                n -= n // each * each
            else:
                inside, copies = open_[gap].pop()
                used = min(copies, n)
                if copies > used:
                    open_[gap].append((inside, copies - used))
                open_[gap - length].append(((*inside, length), used))
                n -= used
    return fills + [fill for there in open_.values() for fill in there]


def _places(fills: list[Fill]) -> dict[str, np.ndarray]:
    """Runs of numbers within a length, and where the first piece of a run goes; the next ones go to the next sequences."""
    used: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for lengths, copies in fills:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "number", "sequence", "offset"), columns))


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: rows of one sequence lie one after another and fill at most ``capacity``.

    ``pieces`` has a column length from 1 to ``capacity`` and columns ``order`` that tell its rows apart.
    It is read several times, so it should be stored. Columns named sequence_id or offset are replaced.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset", "_number")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_fills(counts, capacity))
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(places["length"], np.arange(capacity + 2))
        for batch in batches:
            length, number = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_number"))
            run = np.zeros(len(length), np.int64)
            for x in np.unique(length):
                rows, runs = length == x, slice(first[x], first[x + 1])
                run[rows] = first[x] + np.searchsorted(places["number"][runs], number[rows], "right") - 1
            sequence = places["sequence"][run] + number - places["number"][run]
            kept = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(places["offset"][run])], schema=pa.schema([*kept.schema, *schema]))

    numbered = sequence_number(pieces, ["length"], order, "_number").withColumn("_number", F.col("_number") - 1)
    out = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.select(*pieces.columns, "_number").mapInArrow(place, out)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of each document and ``end_id``, as spans of at most ``capacity``: doc_id, piece, start, length, ids_crc32.

    Only longer documents are cut; their first piece takes what full pieces leave. A null or empty text is
    its end id alone. Other columns are not read.
    """
    ship_package(documents.sparkSession)
    end = np.uint32(end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            ids, at = encoder(tokenizer).ids(batch.column("text"))
            out = []
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own, start = np.append(ids[a:b], end), 0
                for piece, stop in enumerate(range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)):
                    out.append((row, piece, start, stop - start, zlib.crc32(own[start:stop].astype("<u4", copy=False))))
                    start = stop
            row, piece, start, length, crc = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc)})

    narrow = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of ``documents`` placed in a sequence: the spans of ``token_pieces`` with sequence_id and offset.

    An empty table gives an empty result. Documents may repeat, ids included: each row is packed.
    """
    pieces = reliable_checkpoint(token_pieces(documents, tokenizer, capacity))
    return pack(pieces, ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` under ``root`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
