"""Languages are told apart on held-out texts, quality rules find faulty texts, and odd texts get defined results."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from panelq.llm import language_id, queries, quality_rules


def test_held_out_languages(spark, data_root):
    tables = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(truth, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(documents):
    docs = documents(["der und die", "the and of", None, "12 + 3", ""] * 3, ["de", "en", "en", None, "de"] * 3)
    net = language_id.learn_languages(docs)
    rows = docs.select(language_id.predicted_language(net, F.col("text")).alias("found"), "text").collect()
    assert {r.text: r.found.language for r in rows} == {
        "der und die": "de", "the and of": "en", None: "und", "12 + 3": "und", "": "und"}
    assert language_id.keep_known_languages(docs).columns == docs.columns
    assert language_id.learn_languages(docs.limit(0)) is None
    assert language_id.keep_known_languages(docs.limit(0)).count() == 0


def test_texts_in_unlearned_languages_go(spark, data_root, words):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 1000").select("doc_id", "text", "lang")
    # Made up for the test: long texts of letters in no language.
    junk = spark.createDataFrame([(-i, words(900), None) for i in range(1, 21)], docs.schema)
    known = F.when(F.col("lang") != "es", F.col("lang"))
    kept = language_id.keep_known_languages(docs.withColumn("lang", known).union(junk)).select("doc_id")
    share = {r.lang: r.share for r in docs.union(junk).join(kept.withColumn("kept", F.lit(1)), "doc_id", "left").groupBy("lang").agg(
        (F.count("kept") / F.count("*")).alias("share")).collect()}
    assert share.pop(None) == 0 and share.pop("es") < 0.05
    assert len(share) == 3 and min(share.values()) > 0.98


def test_usage_is_counted_over_all_labelled_texts(documents, words):
    texts = [words(60) for _ in range(40)] + [None, "12 + 3", words(9)]
    langs = ["aa", "bb"] * 20 + ["aa", "bb", None]
    docs = documents(texts, langs).repartition(3)
    usage = language_id.learn_usage(docs, F.col("text"), F.col("lang"), ["aa", "bb"])
    for k in range(2):
        seen = Counter(t for text in texts[k:40:2] for t in language_id.trigrams(text.encode()).tolist())
        total = sum(seen.values()) + 0.1 * language_id.TRIGRAMS
        for trigram in (*list(seen)[:200], 5):
            assert abs(usage.logs[k][trigram] - math.log((seen[trigram] + 0.1) / total)) < 1e-4
    assert all(-12 < least < 0 for least in usage.least)


def figures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_figures_and_verdicts(documents, words):
    clean = [words(80) + "." for _ in range(60)]
    # Made up for the test: texts with symbols after every word, in capitals, and with one word over and over.
    bad = [words(80).replace(" ", "### ") for _ in range(6)] + [words(80).upper().replace(" ", "!! ") for _ in range(6)]
    odd = [None, "", "a b c a b c\nx\nx\n\n \n", "\u00a0é\u2003ü\x1cz", "word " * 100, words(49)]
    texts = clean + bad + odd
    rows = quality_rules.document_quality(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == figures(text or "")
    assert [r.kept for r in rows] == [True] * len(clean) + [False] * (len(bad) + len(odd))
    assert [r.base_failed for r in rows[-6:]] == [True] * 6
    kept = quality_rules.keep_good_documents(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(clean))) and kept.columns == documents([]).columns
    assert quality_rules.keep_good_documents(documents([])).count() == 0
    assert quality_rules.document_quality(documents([])).count() == 0
