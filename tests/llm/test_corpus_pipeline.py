"""The pipeline's stages keep clean documents and act on faulty ones."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


def test_whole_pipeline(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.filter("text <> ''").collect()}
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)


def test_shared_passages_of_over_50_words_are_cut(spark, documents, words):
    short = lambda n: " ".join(word[:3] for word in words(n).split())
    long, just_too_short = short(51), short(50)
    own = [words(60) for _ in range(8)]
    texts = [
        f"{own[0]} {long} {own[1]}", f"{own[2]}\n{long.replace(' ', '  ', 3)}\n{own[3]}",
        f"{own[4]} {just_too_short} {own[5]}", f"{own[6]} {just_too_short} {own[7]}",
    ]
    assert len(long) < 400
    rows = corpus_pipeline.cut_repeated_passages(spark, documents(texts), "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{own[0]} {own[1]}", f"{own[2]}\n{own[3]}", *texts[2:]]
    assert all(r.n_chars == len(r.text) for r in rows)


# Names that stages use for columns of their own, and one that needs quoting.
CLASHING = [
    "kept", "n_bytes", "n_removed", "n_spans", "row_a", "spans", "result", "figures", "quality", "fingerprint", "ids",
    "component_id", "sequence_id", "offset", "piece", "length", "partition", "nth", "place", "label", "dotted.name",
]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages_take_odd_tables(spark, words, scratch, rows):
    text = words(90)
    texts = [text, text, None, "", " ", "a", "?!", words(30_000), words(80), words(81)] if rows == "odd" else []
    data = [(i if i % 4 else None, t, "xx" if i % 3 else None, None, len(t or "")) for i, t in enumerate([*texts, *texts])]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", *[f"if(doc_id > 2, 'x', null) as `{name}`" for name in CLASHING])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, "")
        found.write.parquet(f"{scratch}/{number}")
        found = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        assert found.count() > 0 or rows == "none" and found.count() == 0
