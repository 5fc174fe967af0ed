"""Tables made up for the tests: a few documents with odd ones among them."""

from __future__ import annotations

import random

import pytest

from panelq.llm.storage import prepare_workers

# `text_key`, `spans` and `figures` clash with names that operators use on the way.
SCHEMA = "doc_id long, text string, lang string, text_key string, spans int, figures string, n_chars long"


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


@pytest.fixture
def words():
    rng = random.Random(11)

    def some(n: int) -> str:
        return " ".join("".join(rng.choice("abcdeéfghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return some


@pytest.fixture
def documents(spark):
    """A table of documents from texts; ids count from 0."""

    def make(texts: list[str | None], langs: list[str | None] | None = None):
        rows = [
            (i, t, langs[i] if langs else "xx", "k", i, "f", len(t or "")) for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make
