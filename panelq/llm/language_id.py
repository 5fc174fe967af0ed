"""Language identification with a small convolutional network over UTF-8 bytes.

Filters of several widths slide over a window of bytes, each keeps its strongest answer in the window
(max pooling), and a softmax layer turns the answers into language probabilities. The network is trained
with numpy on the driver from a bounded sample of labelled text. Whole texts are then cut into windows of
fixed length, scored in batches, and the windows of a text vote with their log-probabilities.

The network only chooses among the languages it knows, and the longer a text, the surer it is, whatever the text.
Whether a text is in the chosen language at all is told by how usual its byte trigrams are there, on average. What is
usual is counted over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
# The least log-probability a window can give a language, so that a foreign passage cannot decide alone.
LEAST_LOG = -5.0
TRIGRAMS = 1 << 16
# Means of log-probabilities are counted in steps; none is below -LEVEL * LEVELS.
LEVEL, LEVELS = 0.005, 1 << 13


class Network(NamedTuple):
    """`taps[w][k]` maps the byte at offset k of a filter of width w to its share in each filter's answer."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def answers(net: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest answer of every filter in each window, and the place where it starts."""
    best, places = [], []
    for taps in net.taps:
        span = windows.shape[1] - len(taps) + 1
        total = np.take(taps[0], windows[:, :span], axis=0)
        for k in range(1, len(taps)):
            total += np.take(taps[k], windows[:, k:k + span], axis=0)
        best.append(total.max(axis=1))
        places.append(total)
    return np.maximum(np.concatenate(best, axis=1) + net.bias, 0), places


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(texts: list[bytes], labels: list[str], epochs: int = 20, batch: int = 64, seed: int = 7) -> Network:
    """Fit the network to labelled stretches of text with Adam; classes count alike whatever their size."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    x = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(x, texts, strict=True):
        row[:min(len(text), WINDOW)] = np.frombuffer(text[:WINDOW], np.uint8)
    y = np.array([languages.index(v) for v in labels])
    class_weight = len(y) / (len(languages) * np.maximum(np.bincount(y, minlength=len(languages)), 1))
    n_filters = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at:at + batch]
            net = Network(languages, params[:-3], *params[-3:])
            hidden, totals = answers(net, x[rows])
            chance = np.exp(log_softmax(hidden @ net.weights + net.offset))
            error = chance
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= class_weight[y[rows]][:, None] / len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for i, (taps, total) in enumerate(zip(net.taps, totals, strict=True)):
                grad, place = np.zeros_like(taps), total.argmax(axis=1)
                share = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(taps)):
                    seen = np.take_along_axis(x[rows], place + k, axis=1)
                    np.add.at(grad[k], (seen, np.arange(FILTERS)), share)
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(params, grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, params[:-3], *params[-3:])


def predict(net: Network, texts: list[bytes], block: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Language number and probability of each whole text, from all its windows."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = -(-sizes // WINDOW)
    flat = np.zeros(int(windows.sum()) * WINDOW, np.uint8)
    starts = np.cumsum(windows) - windows
    for start, text in zip(starts.tolist(), texts, strict=True):
        flat[start * WINDOW:start * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
    x = flat.reshape(-1, WINDOW)
    scores = np.zeros((len(x), len(net.languages)))
    for at in range(0, len(x), block):
        hidden, _ = answers(net, x[at:at + block])
        scores[at:at + block] = np.maximum(log_softmax(hidden @ net.weights + net.offset), LEAST_LOG)
    # A short last window knows less and counts by its length.
    owner = np.repeat(np.arange(len(texts)), windows)
    length = np.minimum(sizes[owner] - (np.arange(len(x)) - starts[owner]) * WINDOW, WINDOW)
    votes = np.zeros((len(texts), len(net.languages)))
    np.add.at(votes, owner, scores * (length / WINDOW)[:, None])
    chance = np.exp(log_softmax(votes))
    best = chance.argmax(axis=1)
    return best, chance[np.arange(len(texts)), best]


class Usage(NamedTuple):
    """Log-probability of each hashed trigram in each language, and the least mean of a text in that language."""

    logs: np.ndarray
    least: np.ndarray


def trigrams(text: bytes) -> np.ndarray:
    """Hashes of the trigrams of a text between two spaces."""
    x = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    return (((x[:-2] << 16) + (x[1:-1] << 8) + x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def trigram_counts(rows: DataFrame) -> DataFrame:
    """How often each hashed trigram stands in all texts of each language of (language, text): language, trigram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            seen: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                seen.setdefault(language, []).append(trigrams(text))
            for language, parts in seen.items():
                found[language] = found.get(language, 0) + np.bincount(np.concatenate(parts), minlength=TRIGRAMS)
        for language, counts in found.items():
            own = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([language] * len(own), pa.string()), pa.array(own), pa.array(counts[own])], names=["language", "trigram", "n"])

    return rows.mapInArrow(count, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n"))


def stretch_levels(rows: DataFrame, languages: list[str], counts: np.ndarray) -> DataFrame:
    """How usual the trigrams of all stretches of the texts are in each language: language, measured, level, n.

    A level is a mean log-probability in steps of `LEVEL`. In its own language a text is held out from the counts.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, totals = logs_of(counts), counts.sum(axis=1) + 0.1 * TRIGRAMS
        for batch in batches:
            codes = []
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                own, seen = languages.index(language), trigrams(text)
                # What is left after the last whole stretch counts with it.
                starts = np.arange(max(1, len(seen) // WINDOW)) * WINDOW
                usual = logs.take(seen, axis=1)
                _, at, times = np.unique(seen, return_inverse=True, return_counts=True)
                usual[own] = np.log((counts[own].take(seen) - times[at] + 0.1) / (totals[own] - len(seen)))
                means = np.add.reduceat(usual, starts, axis=1) / np.diff(np.append(starts, len(seen)))
                pair = own * len(languages) + np.arange(len(languages))
                codes.append((pair[:, None] * LEVELS + np.minimum(-means / LEVEL, LEVELS - 1).astype(np.int64)).ravel())
            if codes:
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                pair, level = np.divmod(code, LEVELS)
                columns = [*np.divmod(pair, len(languages)), -level, n]
                yield pa.record_batch([pa.array(c) for c in columns], names=["language", "measured", "level", "n"])

    levels = rows.mapInArrow(measure, "language long, measured long, level long, n long")
    return levels.groupBy("language", "measured", "level").agg(F.sum("n").alias("n"))


def logs_of(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.1
    return np.log(counts / counts.sum(axis=-1, keepdims=True)).astype(np.float32)


def learn_usage(docs: DataFrame, text: Column, language: Column, languages: list[str]) -> Usage:
    """Count the trigrams of all labelled texts, and set the least means on all their stretches.

    The least mean lies halfway between what nearly all stretches of the language reach, each held out from the counts
    with its text, and what the nearest other language does, which stands for the languages that are not known.
    """
    rows = docs.select(language.alias("language"), text.alias("text")).filter(F.col("language").isin(languages) & F.col("text").rlike(r"\p{L}"))
    counts = np.zeros((len(languages), TRIGRAMS), np.int64)
    found = trigram_counts(rows).toPandas()
    counts[found["language"].map(languages.index).to_numpy(np.int64), found["trigram"]] = found["n"]
    levels = stretch_levels(rows, languages, counts).toPandas().sort_values("level")

    def reached(own: int, measured: int, share: float) -> float:
        part = levels[(levels["language"] == own) & (levels["measured"] == measured)]
        upto = part["n"].cumsum().to_numpy()
        return float(part["level"].iloc[np.searchsorted(upto, share * upto[-1])] - 1) * LEVEL

    least = []
    for k in range(len(languages)):
        nearly_all = reached(k, k, 0.01)
        others = [reached(other, k, 0.5) for other in range(len(languages)) if other != k]
        least.append(min(nearly_all, (nearly_all + max(others, default=nearly_all)) / 2))
    return Usage(logs_of(counts), np.array(least))


def labelled_sample(docs: DataFrame, text: Column, language: Column, per_language: int) -> DataFrame:
    """At most `per_language` stretches of different texts per language (text, language), chosen and placed by a hash.

    The rows of each language are counted first, so that all but about three times the sample are passed over where
    they lie and no language's rows meet in one task.
    """
    rows = docs.select(language.alias("language"), text.alias("text")).filter("language is not null and text is not null")
    share = rows.groupBy("language").count().select("language", (F.lit(3.0 * per_language) / F.col("count")).alias("share"))
    text, chosen = F.col("text"), F.xxhash64("text")
    start = F.pmod(chosen, F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1) + 1
    near = rows.join(F.broadcast(share), "language").filter(
        (F.pmod(F.xxhash64(chosen), F.lit(1 << 30)) < F.col("share") * (1 << 30)) & text.rlike(r"\p{L}")
    )
    near = near.select("language", chosen.alias("chosen"), F.substring(text, start.cast("int"), F.lit(WINDOW)).alias("text"))
    order = Window.partitionBy("language").orderBy("chosen")
    return near.dropDuplicates(["language", "chosen"]).withColumn("place", F.row_number().over(order)).filter(
        F.col("place") <= per_language
    )


def labelled_stretches(
    docs: DataFrame, text_column: str, language_column: str, per_language: int = 1500
) -> tuple[list[bytes], list[str]]:
    """Stretches of text and their languages, from a sample of the labelled rows bounded by `per_language`."""
    rows = labelled_sample(docs, F.col(text_column), F.col(language_column), per_language).collect()
    rows.sort(key=lambda r: (r["language"], r["place"]))
    return [r["text"].encode() for r in rows], [r["language"] for r in rows]


def learn_languages(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 1500
) -> Network | None:
    """Train on a sample of the labelled rows, bounded by `per_language`; None if there are none.

    Rows with a null language, a null text or a text without letters teach nothing.
    """
    texts, labels = labelled_stretches(docs, text_column, language_column, per_language)
    return train(texts, labels) if texts else None


def predicted_language(net: Network | None, text: Column) -> Column:
    """Struct (language, score) of each whole text; `und` with score 0 for a null text or one without letters."""
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown

    @F.arrow_udf("struct<language:string,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        best, chance = predict(net, [t or b"" for t in texts.cast(pa.binary()).to_pylist()])
        return pa.StructArray.from_arrays(
            [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(chance)], names=["language", "score"]
        )

    found = score(text)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(known, found["language"]).otherwise(UNKNOWN).alias("language"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
    )


def keep_known_languages(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: float = 0.5
) -> DataFrame:
    """The rows whose text is in one of the labelled languages.

    Texts go that have no letters or are null, that the network gives a probability under `least`, or whose trigrams
    are less usual in the language found than those of its own texts, however long the text. With no labelled row to
    learn from, every row goes. Columns stay as they are.
    """
    texts, labels = labelled_stretches(docs, text_column, language_column)
    if not texts:
        return docs.filter(F.lit(False))
    net = train(texts, labels)
    usage = learn_usage(docs, F.col(text_column), F.col(language_column), net.languages)

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        rows = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        best, chance = predict(net, rows)
        usual = [bool(t) and usage.logs[k][trigrams(t)].mean() >= usage.least[k] for t, k in zip(rows, best, strict=True)]
        return pa.array((chance >= least) & np.array(usual, bool))

    text = F.col(text_column)
    return docs.filter(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & known(text))
