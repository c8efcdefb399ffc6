"""Token ids and token counts of whole texts.

Byte-level vocabularies (``tokenizers`` files) never join text across certain places: before a single
space between two visible characters, and between a letter and a following ``.,;:!?``. Texts are cut
there, each distinct piece is encoded once per task, and the ids of a text are those of its pieces.
That gives the library's own ids at a fraction of the time, and bounds the piece that the library
has to hold of a very long text. Other vocabularies encode whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm.text import by_bytes, flat, pieces
from outpost.session import ship_package

#: Bytes that the remembered pieces of a task and their ids may take before it starts afresh, and those of any piece besides its text.
REMEMBERED = 96 << 20
PIECE = 100
OVER_LIMIT = 512

_END = ".,;:!?"
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Bytes that begin no white space: what follows space and control characters, less first bytes of wide spaces.
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_STOP = np.zeros(256, bool)
_STOP[list(_END.encode())] = True
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch
#: Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes as characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = dict(zip((b for b in range(256) if b not in _SHOWN), range(256, 512)))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of vocabulary ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes Arrow arrays of texts with the vocabulary file ``path`` (.json: tokenizers, .model: sentencepiece)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self._ids = lambda texts: model.encode(texts, num_threads=1)
            self.size, self.cuts = model.vocab_size(), False
        else:
            from tokenizers import Tokenizer, pre_tokenizers

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            model = tokenizer.model
            self._ids = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            shown = lambda word: "\u0120" + word[1:].decode() if word.isascii() and word[0] == 32 else word.decode("latin-1").translate(_LETTERS)
            self._word_ids = lambda word: [x.id for x in model.tokenize(shown(word))]
            self.size, split = tokenizer.get_vocab_size(), tokenizer.pre_tokenizer
            added = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
            self.cuts = isinstance(split, pre_tokenizers.ByteLevel) and not split.add_prefix_space and split.use_regex \
                and tokenizer.normalizer is None and not set(added) & {*_END, *" \t\r\n"}
        self._forget()

    def _forget(self) -> None:
        self._place: dict[bytes, int] = {}
        self._tokens, self._starts, self.held = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _encoded(self, new: list[bytes]) -> list[list[int]]:
        """The ids of each piece; a lone Latin word, with or without its space, needs no further splitting."""
        if not self.cuts:
            return self._ids([p.decode("utf-8", "replace") for p in new])
        got = [self._word_ids(p) if _WORD(p) else None for p in new]
        rest = [i for i, ids in enumerate(got) if ids is None]
        for i, ids in zip(rest, self._ids([new[i].decode("utf-8", "replace") for i in rest])):
            got[i] = ids
        return got

    def _places(self, distinct: list[bytes]) -> np.ndarray:
        """Where each piece's ids are, after the unknown ones are encoded."""
        if self.held > REMEMBERED:
            self._forget()
        if new := [p for p in distinct if p not in self._place]:
            got = self._encoded(new)
            lengths = np.fromiter(map(len, got), np.int64, len(got))
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._tokens = np.append(self._tokens, np.fromiter(chain.from_iterable(got), np.uint32, int(lengths.sum())))
            self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(lengths))
            self.held += sum(map(len, new)) + PIECE * len(new) + 4 * int(lengths.sum())
        return np.fromiter((self._place[p] for p in distinct), np.int64, len(distinct))

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = flat(texts)
        cut = np.zeros(len(data), bool)
        if self.cuts and len(data) > 2:
            after_c3 = np.zeros(len(data), bool)  # the Latin letters from À to ÿ, without × and ÷
            after_c3[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            here = data[1:-1]
            cut[1:-1] = (here == 32) & (_VISIBLE[data[:-2]] | after_c3[:-2]) & _NOT_SPACE[data[2:]]
            cut[1:-1] |= _STOP[here] & (_LETTER[data[:-2]] | after_c3[:-2])
        distinct, codes, at = pieces(data, starts, cut)
        return self._places(distinct)[codes], at

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        places, at = self._pieces(texts)
        return np.diff(np.append(0, np.cumsum(np.diff(self._starts)[places]))[at])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's start; the last entry is the end."""
        places, at = self._pieces(texts)
        lengths = np.diff(self._starts)[places]
        ends = np.append(0, np.cumsum(lengths))
        source = np.repeat(self._starts[places] - ends[:-1], lengths) + np.arange(ends[-1])
        return self._tokens[source], ends[at]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process, which a Python worker keeps from task to task."""
    return Encoder(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = OVER_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``documents``.

    Reads doc_id and text alone, so other columns may have any names. A null text counts as empty: no
    bytes, no tokens. Repeated rows and ids are counted row by row; an empty table gives an empty result.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch.column("text")
            sizes = np.diff(flat(texts)[1])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes), "n_tokens": pa.array(encoder(tokenizer).counts(texts).astype(np.int64))})

    narrow = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(count, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` under ``root``."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
