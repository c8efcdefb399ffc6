"""Counting quotient filters: compact, lossless counters of keys made of one or several 64-bit numbers.

The first number of a key is mixed with the others and scrambled, both in ways that can be undone. Its highest bits are
the quotient: entries are sorted, and how many there are of each quotient is all that is kept of it. The other bits and
numbers are the remainder, which is kept in full, so the keys can be read back. Filters that tasks have built of their
rows are cut by quotient and merged part by part, each part in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.llm.text import WORD_BATCH_BYTES, by_bytes, mixed

QUOTIENTS = 1 << 16
#: Entries that a task holds before it hands them on.
HELD = 1 << 20
#: The number of slots of a sieve, a table of one bit each that tells which keys are surely not in a set.
SLOTS = 1 << 26

_PLACE = np.random.default_rng(12).integers(1, 2**63, 8, np.uint64)
_FIRST, _SECOND = (np.uint64(pow(c, -1, 2**64)) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The number of which ``mixed`` makes ``x``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * _SECOND
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * _FIRST
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _others(keys: np.ndarray) -> np.ndarray | int:
    return sum((mixed(k + p) for k, p in zip(keys[1:], _PLACE)), np.uint64(0))


def permuted(keys: np.ndarray) -> np.ndarray:
    """The keys (one column each) with their first row scrambled together with the others."""
    return np.concatenate([mixed(keys[:1] + _others(keys)), keys[1:]])


def restored(entries: np.ndarray) -> np.ndarray:
    """The keys of which ``permuted`` makes ``entries``."""
    return np.concatenate([unmixed(entries[:1]) - _others(entries), entries[1:]])


def summed(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct entries in order, with the sums of their counts."""
    if not len(counts):
        return entries, counts
    order = np.argsort(entries[0], kind="stable")
    ordered = entries[:, order]
    changes = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    if (changes & (ordered[0, 1:] == ordered[0, :-1])).any():
        order = np.lexsort(entries[::-1])
        ordered = entries[:, order]
        changes = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    at = np.flatnonzero(np.append(True, changes))
    return ordered[:, at], np.add.reduceat(counts[order], at)


def packed(entries: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A filter of distinct entries in order, cut into parts by quotient: one row for each that has entries."""
    runs = np.bincount((entries[0] >> np.uint64(48)).astype(np.int64), minlength=QUOTIENTS).astype(np.uint32)
    edges = np.arange(parts + 1) * QUOTIENTS // parts
    at = np.append(0, np.cumsum(runs, dtype=np.int64))[edges]
    rest = np.ascontiguousarray(entries.T).view(np.uint8).reshape(len(counts), -1)
    rest = np.delete(rest, [6, 7], axis=1)
    full = np.flatnonzero(np.diff(at))
    cut = lambda values, edges: pa.array([values[edges[p]:edges[p + 1]].tobytes() for p in full], pa.binary())
    return pa.record_batch({"part": pa.array(full.astype(np.int32)), "runs": cut(runs, edges), "remainders": cut(rest, at), "counts": cut(counts.astype(np.uint64), at)})


def unpacked(part: int, parts: int, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The entries and counts of one row of ``packed``."""
    n = np.frombuffer(counts, np.uint64)
    rest = np.frombuffer(remainders, np.uint8).reshape(len(n), -1)
    entries = np.ascontiguousarray(np.insert(rest, [6, 6], 0, axis=1)).view(np.uint64).T.copy()
    sizes = np.frombuffer(runs, np.uint32)
    first = part * QUOTIENTS // parts
    entries[0] |= np.repeat(np.arange(first, first + len(sizes), dtype=np.uint64) << np.uint64(48), sizes)
    return entries, n


def count_keys(rows: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], width: int, parts: int, least: int) -> DataFrame:
    """Counts the keys that ``keys`` finds in batches of ``rows`` (an array with one column for each occurrence).

    Returns those found ``least`` times or more: mark (the scrambled first number), key (an array) and n. ``parts``, up to
    65,536, should grow with the input, as one task merges a part.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in by_bytes(batches, size=WORD_BATCH_BYTES):
            found = permuted(keys(batch))
            held.append(summed(found, np.ones(found.shape[1], np.uint64)))
            n += len(held[-1][1])
            if n > HELD:
                yield packed(*_merged(held, width), parts)
                held, n = [], 0
        if n:
            yield packed(*_merged(held, width), parts)

    def merge(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        entries, n = _merged([unpacked(part, parts, *row) for row in zip(*(table.column(c).to_pylist() for c in ("runs", "remainders", "counts")))], width)
        entries, n = entries[:, n >= least], n[n >= least]
        key = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(restored(entries).T).reshape(-1).view(np.int64)), width)
        return pa.table({"mark": entries[0].view(np.int64), "key": key.cast(pa.list_(pa.int64())), "n": n.view(np.int64)})

    return rows.mapInArrow(build, "part int, runs binary, remainders binary, counts binary") \
        .groupBy("part").applyInArrow(merge, "mark long, key array<long>, n long")


def _merged(filters: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    if len(filters) == 1:
        return filters[0]
    return summed(np.concatenate([np.zeros((width, 0), np.uint64), *(e for e, _ in filters)], axis=1), np.concatenate([np.zeros(0, np.uint64), *(n for _, n in filters)]))


def sieve(marks: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """One bit for each slot that a number in column mark of ``marks`` falls into; its size doesn't grow with ``marks``."""
    shift = 65 - slots.bit_length()
    slot = F.shiftrightunsigned("mark", shift)
    words = marks.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(shiftrightunsigned(mark, {0}) & 63 AS INT))".format(shift))).alias("bits")).toArrow()
    table = np.zeros(slots // 64, np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def passes(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each mark may be in the set of a sieve; False is certain."""
    slot = marks >> np.uint64(65 - (len(table) * 64).bit_length())
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
