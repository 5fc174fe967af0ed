"""Texts encoded in chunks get the ids of the tokenizer library, whatever they share."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelq.llm import chunk_bpe, queries
from panelq.llm.queries import tokenizer_file

ODD = [
    None, "", " ", "\n\t", "a", "It's we'll  do\n\n X", "a" * 3000, "ab" * 900, "日本語 テキスト٣٤ ǅ", "\x1c \x85 x\x1dy", "İΣ ΑΣ",
    "<|endoftext|> é", "x<|startoftext|>y", "\U0001F600 ok", "x" + " " * 500, "e ́é", "\0 \0\0",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def check(found, library):
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_ids_match_the_library(documents, words, library):
    rng = random.Random(4)
    every = [chr(c) for c in (*range(0x3000), *range(0xE000, 0x12000), *range(0x1D000, 0x32400))]
    passages = [words(150) for _ in range(4)] + ["".join(rng.choices(every, k=900)), "ö" * 2000]
    texts = ODD + ["".join(rng.choices(every, k=30)) for _ in range(200)]
    for _ in range(40):  # passages meet in all orders, also inside words
        texts.append(words(rng.randint(0, 9)).join(rng.choices(passages, k=rng.randint(1, 4))))
    texts += [texts[-1]] * 30 + [words(4000)]
    path = tokenizer_file("word_bpe_49k.json")
    docs = documents(texts)
    docs = docs.unionByName(docs.filter("doc_id > 250")).withColumn("ids", F.lit("old")).withColumn("known", F.lit(1))
    found = chunk_bpe.decode_ids(chunk_bpe.encode_texts(docs, path), path)
    assert sorted(found.columns) == sorted([*docs.columns, "decoded"])
    assert found.count() == docs.count()
    check(found, library)
    # A table of bits so small that it takes nearly every chunk for shared changes nothing.
    check(chunk_bpe.decode_ids(chunk_bpe.encode_texts(docs, path, filter_bits=64), path), library)
    assert chunk_bpe.encode_texts(documents([]), path).count() == 0


def test_chunks_are_cut_alike_wherever_they_stand(words):
    passage = words(2000).encode()
    alone, inside, again = (set(chunk_bpe.chunks_of([t])[1]) for t in (passage, b"xy z " + passage + b" end", b"other " + passage))
    assert len(alone) > 10 and len(alone & inside & again) >= len(alone) - 3
    for texts in ([b"", b"a"], [b"a" * 5000], ["é".encode() * 4000, passage]):
        sizes, chunks = chunk_bpe.chunks_of(texts)
        assert b"".join(chunks) == b"".join(texts) and len(sizes) == len(texts)
        assert [c.decode() for c in chunks]


def test_other_tokenizers_are_refused():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition, pytest.raises(ValueError, match="white space"):
        chunk_bpe.Encoder(definition.read())


def test_columns_of_the_query(spark, data_root, library):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.word_token_round_trip(spark, tables).collect()
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    for row in random.Random(1).sample(found, 300):
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), decoded.encode()))
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)
