"""Ranked search, collocations and repeated passages against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from outpost.llm import phrases, quotients, ranking, repeats, text

DOCUMENTS = "doc_id long, text string, lang string, rank int, score double"


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, so that phrases and passages come again; the last rows are odd."""
    draw = random.Random(3)
    known = ["the", "of", "house", "Élan", "river", "x1", "don't", *("".join(draw.choices("abcdehiorst", k=5)) for _ in range(40))]
    passages = [" ".join(draw.choices(known, k=draw.randint(12, 40))) for _ in range(6)]
    texts = []
    for i in range(240):
        parts = [" ".join(draw.choices(known, k=draw.randint(0, 25))) for _ in range(3)]
        if i % 3:
            parts.insert(draw.randint(0, 3), draw.choice(passages))
        texts.append(draw.choice([" ", ". ", "\n", "  \t"]).join(parts))
    texts += [None, "", " ", "...", texts[5], texts[5], "ha " * 400, "ha " * 350, "z" * 50_000, "漢字漢字 「the」 of,the house;of\x0bthe"]
    return [(i, t, [None, "en", "fr", "en"][i % 4], 1, 2.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_hashes_are_those_of_the_words_wherever_they_stand():
    data, starts = text.flat(pa.array(["ab c", "", "c ab", "abc", None, "x" * 9_000_000 + " c"]))
    begin, end, number = text.spans(starts, data != 32)
    assert number.tolist() == [0, 0, 2, 2, 3, 5, 5]
    a, c, c2, a2, abc, long, c3 = text.span_hashes(data, begin, end).tolist()
    assert a == a2 and c == c2 == c3 and len({a, c, abc, long}) == 4


def test_filters_keep_every_key_and_count():
    draw = np.random.default_rng(4)
    keys = draw.integers(0, 40, (3, 5000)).astype(np.uint64)
    halves = [quotients.summed(quotients.permuted(keys[:, i::2]), np.ones(2500, np.uint64)) for i in (0, 1)]
    rows = [(r, quotients.packed(*h, 7).to_pylist()) for r, h in enumerate(halves)]
    parts = [quotients.unpacked(r["part"], 7, r["runs"], r["remainders"], r["counts"]) for _, own in rows for r in own]
    entries, counts = quotients._merged(parts, 3)
    assert dict(zip(map(tuple, quotients.restored(entries).T.tolist()), counts.tolist())) == Counter(map(tuple, keys.T.tolist()))


def test_sieve_lets_all_members_pass(spark):
    marks = np.random.default_rng(5).integers(-2**63, 2**63 - 1, 2000)
    table = quotients.sieve(spark.createDataFrame([(int(m),) for m in marks[:1000]], "mark long"), 1 << 16)
    got = quotients.passes(table, marks.view(np.uint64))
    assert got[:1000].all() and got[1000:].mean() < 0.05


def test_search_equals_scoring_every_document(spark, documents, rows):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counts = {r[0]: Counter(find(_lower(r[1]))) for r in rows}
    n, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    items = [(1, "The river, of the house"), (2, None), (3, "unheard"), (4, rows[7][1]), (5, "HA"), (5, "HA"), (6, "字漢字 漢字漢字")]
    wanted = []
    for item, query in dict(items).items():
        scored = []
        for doc, own in counts.items():
            m = 50 + 50 * own.total() * n // length
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(find(_lower(query))) & set(own))
            scored += [(-score, doc)] if score else []
        wanted += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:20], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranking.search(documents, asked, 20).collect())) == sorted(wanted)
    assert sorted(map(tuple, ranking.search(documents, asked, 20, at_once=2).collect())) == sorted(wanted)
    assert ranking.search(documents.limit(0), asked).count() == ranking.search(documents, asked.limit(0)).count() == 0


def test_buckets_are_passed_over_without_losing_a_document(spark, documents, rows, monkeypatch):
    asked = spark.createDataFrame([(r[0], r[1]) for r in rows[:40]], "item_id long, text string")
    whole = sorted(map(tuple, ranking.search(documents, asked, 5).collect()))
    monkeypatch.setattr(ranking, "BUCKET", 8)
    monkeypatch.setattr(ranking, "FIRST", 20)
    assert sorted(map(tuple, ranking.search(documents, asked, 5).collect())) == whole


def test_collocations_equal_counting_every_phrase(documents, rows):
    counts, words = defaultdict(Counter), Counter()
    for _, own, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", _lower(own)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    wanted = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= 4 and len(p) > 1}
        within = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * own[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        wanted += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:60], 1)]
    assert len(wanted) > 100
    assert sorted(map(tuple, phrases.collocations(documents, 60, 4).collect())) == sorted(wanted)
    assert phrases.collocations(documents.limit(0)).count() == 0


def _after_removal(rows: list[tuple]) -> list[tuple]:
    words = {r[0]: re.findall("[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    first: dict = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i:i + 13]), doc)
    out = []
    for doc, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < doc for j in range(i, i + 13)}
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 5])
def test_repeated_passages_equal_comparing_all_windows(documents, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SHARD", 50)
    wanted = _after_removal(rows)
    assert sum(r[2] for r in wanted) > 1000
    assert sorted(map(tuple, repeats.without_repeats(documents).collect())) == wanted


def test_repeats_in_rows_with_odd_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(3, passage), (3, f"a {passage}"), (None, f"{passage} b"), (4, passage), (4, passage)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(0, 20, "b"), (3, 0, passage), (3, 0, f"a {passage}"), (4, 20, ""), (4, 20, "")]
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in got) == sorted(wanted)
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
