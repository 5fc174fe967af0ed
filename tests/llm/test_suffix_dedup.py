"""Repeated strings are found and cut exactly as a comparison of all strings says."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelq.llm import suffix_dedup
from panelq.llm.suffix_order import suffix_order


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        covered = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                covered[i:i + length] = True
        runs = int((np.diff(np.append(False, covered).astype(int)) == 1).sum())
        found.append((int(covered.sum()), runs, bytes(b for b, c in zip(d, covered) if not c)))
    return found


@pytest.mark.parametrize("symbols", [1, 2, 5])
def test_suffix_order_matches_sorting(symbols):
    rng = random.Random(symbols)
    for size in (1, 2, 50, 300, 700):
        text = [rng.randint(1, symbols) for _ in range(size)] + [0]
        assert suffix_order(np.array(text), symbols + 1).tolist() == sorted(range(size + 1), key=lambda i: text[i:])


def test_cuts_match_brute_force(documents, words):
    shared, long = words(30), words(400)
    texts = [
        words(60) + shared + words(20), shared + words(50), words(40) + " " + shared, long, long, long + "x",
        "ab" * 300, (words(10) + " ") * 4, "", None, "short", "é" * 90, words(90), long[50:700] + words(9),
    ]
    rows = suffix_dedup.remove_repeats(documents(texts), length=60).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected(texts, 60)
    assert [r.text_key for r in rows] == ["k"] * len(texts)


def test_a_passage_in_many_texts_is_dealt_out(documents, words, monkeypatch):
    # 50 bytes of 60 are shared, each time with other text around them; some texts share more.
    passage, more = words(30)[:50], words(30)
    texts = [words(20) + passage + words(20) for _ in range(300)]
    texts += [words(9) + more + passage + more + words(9) for _ in range(3)] + [texts[0], texts[1][:-9], passage * 4]
    largest = []

    def watched(pieces, length, sort=suffix_dedup.sorted_shards):
        largest.append(pieces.groupBy("key").agg(F.sum(F.length("data")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return sort(pieces, length)

    monkeypatch.setattr(suffix_dedup, "KEY_BYTES", 5_000, raising=False)
    monkeypatch.setattr(suffix_dedup, "sorted_shards", watched)
    rows = suffix_dedup.remove_repeats(documents(texts), length=60).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected(texts, 60)
    assert largest[0] <= 5_000


def test_repeated_rows_and_empty_tables(documents, words):
    one = documents([words(50)])
    assert [r.n_removed for r in suffix_dedup.remove_repeats(one, length=50).collect()] == [0]
    twice = suffix_dedup.remove_repeats(one.union(one), length=50).collect()
    assert [bytes(r.kept) for r in twice] == [b"", b""]
    assert suffix_dedup.remove_repeats(one.limit(0)).count() == 0


def test_texts_stay_readable(documents, words):
    shared = "é" * 31
    docs = documents(["a" + shared + words(9), "bc" + shared + words(9), None])
    rows = suffix_dedup.drop_repeats(docs, length=51, size_column="n_chars").orderBy("doc_id").collect()
    assert rows[2].text is None and all(r.n_chars == len(r.text) for r in rows[:2])
    assert suffix_dedup.drop_repeats(docs).columns == docs.columns
