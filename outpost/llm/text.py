"""Text columns as flat numpy arrays inside tasks: words of a whole Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
#: For operators that hold several numbers for each word of a batch.
WORD_BATCH_BYTES = 3 << 20

#: ASCII letters and digits, and every byte of a character beyond ASCII, belong to words.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: For ``bytes.translate``: ASCII lower case, and a space for whatever belongs to no word.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if _WORD[b] else 32 for b in range(256))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` (null: empty) and where each text starts; the last entry is the end."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, kind)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], (starts - starts[0]).astype(np.int64)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``size`` bytes of ``column`` each, so that one holds few long texts or many short ones."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def pieces(data: np.ndarray, starts: np.ndarray, cut: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cuts ``data`` before each byte marked in ``cut`` and at each start of a text.

    Returns the distinct pieces, for each piece in turn its place among them, and where each
    text's pieces start.
    """
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    marks = np.append(cut, True)
    marks[starts] = True
    at = np.flatnonzero(marks).astype(np.int32)
    array = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    coded = array.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(at, starts)


def words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Like ``pieces``, for words in lower case (ASCII letters only); b"" stands for text before a first word."""
    data, starts = flat(texts)
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    distinct, codes, at = pieces(data, starts, begins)
    return [w.translate(_PLAIN).strip() for w in distinct], codes, at


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: For ``table[data]``: ASCII letters in lower case.
LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)
#: Bytes that are hashed at once.
_AT_ONCE = 1 << 19


def marked(characters: bytes) -> np.ndarray:
    """For ``table[data]``: which bytes are among ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def spans(starts: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of marked bytes begins and ends, and the number of its text.

    No run goes on into the next text, nor past a byte marked in ``cuts``, where another one begins.
    """
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    edge = np.zeros(len(inside) + 1, bool) if cuts is None else np.append(cuts, False)
    edge[starts] = True
    begin = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    return begin, end, np.searchsorted(starts, begin, "right") - 1


@lru_cache(maxsize=4)
def _drawn(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of a random odd number and of its inverse."""
    draw = np.random.default_rng([17, seed])
    factor = int(draw.integers(1, 2**62)) * 2 + 1
    powers = [np.cumprod(np.append(np.uint64(1), np.full(_AT_ONCE, f, np.uint64))) for f in (factor, pow(factor, -1, 2**64))]
    return draw.integers(0, 2**64 - 1, 256, np.uint64), *powers


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, where spans follow one another.

    Each is a polynomial in a random number, taken from running sums over all bytes. Spans of more than half a MB are
    hashed in parts of that length.
    """
    values, up, down = _drawn(seed)
    out, i = np.zeros(len(begin), np.uint64), 0
    while i < len(begin):
        a, j = begin[i], int(np.searchsorted(end, begin[i] + _AT_ONCE, "right"))
        if j <= i:
            parts = np.arange(a, end[i], _AT_ONCE)
            for h in (span_hashes(data, parts[k:k + 1], np.minimum(parts[k:k + 1] + _AT_ONCE, end[i]), seed)[0] for k in range(len(parts))):
                out[i:i + 1] = mixed(out[i:i + 1] * values[1:2] + h)
            i += 1
            continue
        sums = np.append(np.uint64(0), np.cumsum(values[data[a:end[j - 1]]] * up[:end[j - 1] - a]))
        out[i:j] = (sums[end[i:j] - a] - sums[begin[i:j] - a]) * down[begin[i:j] - a]
        i = j
    return mixed(out)


#: Scripts written without spaces, as ranges of the first two bytes of their characters in UTF-8:
#: Thai and Lao, Burmese, Khmer, kana and Chinese, and rarer Chinese characters.
_UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0B3)]
#: Signs beyond ASCII: Latin-1 signs, multiplication and division, general and East Asian punctuation.
_SIGNS = [(0xC280, 0xC2A9), (0xC2AB, 0xC2B4), (0xC2B6, 0xC2B9), (0xC2BB, 0xC2BF), (0xC397, 0xC397), (0xC3B7, 0xC3B7), (0xE280, 0xE281), (0xE380, 0xE380)]
_WIDE_SIGNS = [(0x81, 0x8F), (0x9A, 0xA0)]


def _in_ranges(size: int, ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(size, bool)
    for a, b in ranges:
        table[a:b + 1] = True
    return table


_UNSPACED_TABLE, _SIGN_TABLE, _WIDE_TABLE = _in_ranges(1 << 16, _UNSPACED), _in_ranges(1 << 16, _SIGNS), _in_ranges(256, _WIDE_SIGNS)


def words_of_any_script(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (ASCII letters only), and where each text's words start; the last entry is the end.

    Punctuation of any script separates words. A character of a script without spaces is a word of its own.
    """
    data, starts = flat(texts)
    data = LOWER[data]
    inside, cuts = _WORD[data], None
    lead = np.flatnonzero(data >= 0xC2)
    if len(lead):
        after = np.append(data, np.zeros(3, np.uint8))
        first = data[lead].astype(np.int32) << 8 | after[lead + 1]
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        sign = _SIGN_TABLE[first] | ((first == 0xEFBC) & _WIDE_TABLE[after[lead + 2]])
        own = _UNSPACED_TABLE[first]
        for i in range(3):
            inside[lead[sign & (size > i)] + i] = False
        if own.any():
            cuts = np.zeros(len(data) + 4, bool)
            cuts[lead[own]] = cuts[lead[own] + size[own]] = True
            cuts = cuts[:len(data)]
    begin, end, text = spans(starts, inside, cuts)
    return span_hashes(data, begin, end), np.searchsorted(text, np.arange(len(starts)))
