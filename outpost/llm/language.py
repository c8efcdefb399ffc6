"""Tells the language of whole texts by their words, and by pieces of words where a word is unknown.

A known word counts by how often each language uses it. An unknown one is looked up by its runs of four letters,
those that are unknown by runs of three, and so on down to single letters. The scores of a text's words add up.

That always names the nearest language. Whether a text is in a learned language at all shows in how many of its runs
of four letters are known, compared with what a new text in the learned languages can be expected to have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.llm.quality import held_out
from outpost.llm.text import by_bytes, words
from outpost.session import ship_package

#: Documents of each language to learn from at most, drawn by a hash of their ids, and its most frequent words to keep.
LEARNED = 5_000
LEARNED_WORDS = 20_000
LONGEST_RUN = 4
NO_LANGUAGE = "und"
#: Words that a task remembers before it starts afresh.
REMEMBERED = 400_000


def _letters(word: bytes) -> str:
    text = word.decode("utf-8", "replace")
    if text.isalpha():
        return text if text.isascii() else text.lower()
    return "".join(filter(str.isalpha, text)).lower()


def _runs(word: str, n: int) -> list[str]:
    word = f" {word} " if n > 1 else word
    return [word[i:i + n] for i in range(len(word) - n + 1)]


class Languages:
    """Log frequencies of words and of runs of letters for each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.names = sorted({lang for lang, _, _ in counts})
        self.runs = [self._table([(lang, run, c) for lang, w, c in counts for run in _runs(w, n)]) for n in range(1, LONGEST_RUN + 1)]
        self.words = self._table([x for x in counts if x[2] > 1])
        self._expected = self._known_runs(counts)
        self._seen: dict[bytes, int] = {}
        self._scores = np.zeros((0, len(self.names) + 2))

    def _table(self, counts: list[tuple[str, str, int]]) -> dict[str, np.ndarray]:
        by_language: dict[str, Counter] = {name: Counter() for name in self.names}
        for lang, word, n in counts:
            by_language[lang][word] += n
        kept = sorted({w for c in by_language.values() for w in c})
        number = np.array([[by_language[name][w] for name in self.names] for w in kept], float).reshape(len(kept), len(self.names))
        total = np.array([c.total() for c in by_language.values()], float)
        return dict(zip(kept, np.log((number + 0.5) / (total + 0.5 * (len(kept) + 1)))))

    @staticmethod
    def _known_runs(counts: list[tuple[str, str, int]]) -> float:
        """The share of known runs to expect in a new text: all but the share of those met once so far (Good-Turing)."""
        met: Counter = Counter()
        for _, word, n in counts:
            for run in _runs(word, LONGEST_RUN):
                met[run] += n
        return 1 - sum(n == 1 for n in met.values()) / max(met.total(), 1)

    def _word(self, word: bytes) -> np.ndarray:
        """The score for each language, the share of known runs, and 1 if the word has letters."""
        if not (letters := _letters(word)):
            return np.zeros(len(self.names) + 2)
        score = self.words.get(letters)
        if score is None:
            score = next((np.mean(found, axis=0) for n in range(LONGEST_RUN, 0, -1) if (found := [self.runs[n - 1][r] for r in _runs(letters, n) if r in self.runs[n - 1]])), np.zeros(len(self.names)))
        n = min(LONGEST_RUN, len(letters) + 2)
        return np.append(score, [np.mean([r in self.runs[n - 1] for r in _runs(letters, n)]), 1])

    def tell(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its share of the likelihood of all, and how familiar the text is.

        That is the mean share of known runs in its words over the expected one: about 1 in a learned language.
        """
        distinct, codes, at = words(texts)
        if len(self._seen) > REMEMBERED:
            self._seen, self._scores = {}, self._scores[:0]
        if new := [w for w in dict.fromkeys(distinct) if w not in self._seen]:
            self._seen.update(zip(new, range(len(self._seen), len(self._seen) + len(new))))
            self._scores = np.concatenate([self._scores, np.stack([self._word(w) for w in new])])
        place = np.fromiter((self._seen[w] for w in distinct), np.int64, len(distinct))[codes]
        sums = np.diff(np.concatenate([np.zeros((1, len(self.names) + 2)), np.cumsum(self._scores[place], axis=0)])[at], axis=0)
        n, known, sums = np.round(sums[:, -1]), sums[:, -2], sums[:, :-2]
        if not self.names:
            return [NO_LANGUAGE] * len(n), np.zeros(len(n)), np.zeros(len(n))
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        names = [self.names[i] if there else NO_LANGUAGE for i, there in zip(sums.argmax(axis=1), n)]
        familiar = np.where(n > 0, known / np.maximum(n, 1) / self._expected, 0.0) if self._expected else np.sign(n)
        return names, np.where(n > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0), familiar


def learn(documents: DataFrame, at_most: int = LEARNED) -> Languages:
    """Word counts by ``lang`` of at most ``at_most`` documents of each language that aren't held out."""
    ship_package(documents.sparkSession)
    usable = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
    first = lambda rows, order, most: rows.withColumn("_place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_place") <= most).drop("_place")
    drawn = first(usable.select("doc_id", "lang").distinct(), [F.xxhash64("doc_id"), "doc_id"], at_most).select("doc_id").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            distinct, codes, at = words(batch.column("text"))
            named = batch.column("lang").dictionary_encode()
            lang = np.repeat(named.indices.to_numpy(), np.diff(at)).astype(np.int64)
            pair, n = np.unique(lang * max(len(distinct), 1) + codes, return_counts=True)
            letters = [_letters(w) for w in distinct]
            yield pa.record_batch({"lang": named.dictionary.take(pa.array(pair // max(len(distinct), 1))), "word": pa.array([letters[i] for i in pair % max(len(distinct), 1)], pa.string()), "n": pa.array(n)})

    counts = usable.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").join(F.broadcast(drawn), "doc_id").select("lang", "text") \
        .mapInArrow(counted, "lang string, word string, n long").where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    most = first(counts, [F.desc("n"), "word"], LEARNED_WORDS).orderBy("lang", F.desc("n"), "word").toArrow()
    return Languages(list(zip(*(most.column(c).to_pylist() for c in ("lang", "word", "n")))))


def with_language(documents: DataFrame, languages: Languages, name: str = "lang_pred", score: str = "score", familiar: str = "familiar") -> DataFrame:
    """``documents`` with the columns ``name``, ``score`` and ``familiar``; columns of these names are replaced."""
    spark = documents.sparkSession
    ship_package(spark)
    shared, rest = spark.sparkContext.broadcast(languages), documents.drop(name, score, familiar)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            names, scores, known = shared.value.tell(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(known)], names=[*batch.schema.names, name, score, familiar])

    return rest.mapInArrow(told, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rest.schema)}, `{name}` string, `{score}` double, `{familiar}` double")


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``documents``, learned from its own lang where that isn't null.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if no document has a language.
    A tie goes to the language that comes first by name. Columns but doc_id, text and lang aren't read.
    """
    told = with_language(documents.select("doc_id", F.col("text").cast("string").alias("text")), learn(documents))
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each of the ``documents`` under ``root``."""
    return identify_languages(spark.read.parquet(f"{root}/documents.parquet"))
