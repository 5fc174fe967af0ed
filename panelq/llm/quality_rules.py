"""Weakly supervised text quality: rules vote, expectation-maximisation weighs them.

Each rule looks at one figure of a text and votes that the text is good, that it is bad, or
abstains. No rule is trusted alone. Documents are counted by their combination of votes, and
expectation-maximisation over these counts estimates how often good and bad texts get each vote of
each rule, and from that the probability that a text with given votes is good. The number of
combinations is fixed by the number of rules (3^7), so the counts fit the driver whatever the corpus.

Words are runs of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelq.llm.storage import fresh, own_columns, stored

SYMBOLS = b"#*$%&|<>"
FIGURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_exclaims",
    "n_plain_words",
)
FIGURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in FIGURES])


# A word of letters, small after the first, with at most one mark behind it.
PLAIN_WORD = re.compile(rb"(?<!\S)[A-Za-z\x80-\xff][a-z\x80-\xff]*[.,;:?!]?(?!\S)")


class Rule(NamedTuple):
    """Looks at figure / per: votes `low` below `at`, `high` from `at` on; None abstains."""

    figure: str
    per: str
    at: float
    low: bool | None
    high: bool | None


RULES = (
    Rule("n_plain_words", "n_words", 0.85, None, True),
    Rule("n_plain_words", "n_words", 0.5, False, None),
    Rule("n_symbols", "n_words", 0.1, None, False),
    Rule("n_repeat_words", "n_words", 0.25, None, False),
    Rule("n_dup_lines", "n_lines", 0.3, None, False),
    Rule("n_upper_words", "n_words", 0.3, None, False),
    Rule("n_exclaims", "n_words", 0.2, None, False),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # three numbers would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows) + 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return int(covered.sum())


def text_figures(text: bytes) -> tuple[int, ...]:
    """The figures of one UTF-8 text, in the order of FIGURES; word_chars still counts bytes."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count(b"!"),
        len(PLAIN_WORD.findall(text)),
    )


@F.arrow_udf(FIGURES_TYPE)
def figures_of(texts: pa.Array) -> pa.Array:
    columns = np.array(
        [text_figures(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.int64
    ).reshape(len(texts), len(FIGURES)).T.copy()
    # Bytes beyond one per code point are the same for the text and for its words.
    extra = pc.fill_null(pc.subtract(pc.binary_length(texts), pc.utf8_length(texts)), 0)
    columns[FIGURES.index("word_chars")] -= extra.to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(FIGURES))


def votes(figures: Column) -> Column:
    """One digit per rule: 0 bad, 1 abstains, 2 good; a text without words gets abstentions only."""
    digits = {False: "0", None: "1", True: "2"}
    digit = [
        F.when(figures[r.figure] >= figures[r.per] * r.at, digits[r.high]).otherwise(digits[r.low]) for r in RULES
    ]
    return F.when(figures["n_words"] > 0, F.concat(*digit)).otherwise("1" * len(RULES))


def good_probability(counts: dict[str, int], steps: int = 200) -> dict[str, float]:
    """Posterior probability of a good text for each combination of votes, by expectation-maximisation.

    Starts from the belief that a text with any bad vote is rather bad; votes are taken as
    independent given the quality, with one pseudo-count per possible vote.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    cast = np.array([[int(v) for v in p] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    one_hot = np.eye(3)[cast]
    good = np.where((cast == 0).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        belief = []
        for weight in (n * (1 - good), n * good):
            table = np.einsum("p,prv->rv", weight, one_hot) + 1
            table /= table.sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (n.sum() + 2)
            belief.append(np.log(prior) + np.einsum("prv,rv->p", one_hot, np.log(table)))
        now = 1 / (1 + np.exp(np.clip(belief[0] - belief[1], -500, 500)))
        done = np.abs(now - good).max() < 1e-9
        good = now
        if done:
            break
    return dict(zip(patterns, good.tolist(), strict=True))


def judge(figures: DataFrame, column: str, least: float = 0.5) -> DataFrame:
    """Add `quality` (probability of a good text), `base_failed` and `kept` from the column of figures.

    `base_failed` marks texts with fewer than 50 words or with over half of their words repeated;
    they are never kept. Other texts are kept from `quality` = `least` on.
    """
    spark = figures.sparkSession
    pattern = votes(F.col(column))
    counts = {r[0]: r[1] for r in figures.groupBy(pattern.alias("votes")).count().collect()}
    chance = good_probability(counts)
    schema = "vote_pattern string, quality double"
    table = F.broadcast(spark.createDataFrame(list(chance.items()), schema))
    f = F.col(column)
    failed = (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEAT_PERCENT * f["n_words"])
    return (
        figures.join(table, pattern == table["vote_pattern"], "left")
        .drop("vote_pattern")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least))
    )


def document_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Quality figures and verdict of every document: the id, FIGURES, quality, base_failed, kept.

    A null or empty text has zero figures and fails. Repeated rows are judged each; an empty table
    gives an empty result; other columns are ignored.
    """
    narrow = docs.select(F.col(id_column), figures_of(F.col(text_column)).alias("figures"))
    return judge(stored(narrow, "quality-figures"), "figures").select(
        id_column, "figures.*", "quality", "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text the rules keep, with their columns unchanged.

    Texts are read twice, once to weigh the rules and once to filter, so none is shuffled.
    """
    spark = docs.sparkSession
    column = fresh(docs, "figures")
    narrow = stored(docs.select(figures_of(F.col(text_column)).alias(column)), "quality-figures")
    counts = {r[0]: r[1] for r in narrow.groupBy(votes(F.col(column)).alias("votes")).count().collect()}
    good = [p for p, chance in good_probability(counts).items() if chance >= 0.5]
    f = F.col(column)
    passed = (f["n_words"] >= MIN_WORDS) & (100 * f["n_repeat_words"] <= MAX_REPEAT_PERCENT * f["n_words"])
    marked = docs.withColumn(column, figures_of(F.col(text_column)))
    return marked.filter(passed & votes(f).isin(good)).select(*own_columns(docs)) if good \
        else docs.limit(0)
