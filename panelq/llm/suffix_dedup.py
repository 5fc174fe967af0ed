"""Exact removal of text that repeats anywhere in a corpus, by suffix sorting.

A string of `length` bytes that starts at two places makes the suffixes from there neighbours in suffix order.
To sort a corpus in parts, places that may start the same string must come to the same part. Each string is
therefore keyed by the smallest hash of the shorter stretches inside it; neighbouring places mostly share their
key and travel as one piece. Pieces whose key stands nowhere else are settled at once, and equal pieces are
counted and sorted only once. The rest is sorted shard by shard by external induction (`suffix_order`), and
neighbours with a common prefix of `length` bytes are marked.

Nothing is capped: a shard holds whole keys, and a key with more text than one task should hold is dealt out by a
second hash, that of the whole string. So no shard grows with the corpus, however many texts share a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelq.llm.storage import fresh, own_columns, stored
from panelq.llm.suffix_order import running_hash, stretch_hash, suffix_order

CHUNK = 1 << 20
SHARD_BYTES = 1 << 20
# The most text under one key that is sorted in one task.
KEY_BYTES = 1 << 21
WORD = re.compile(rb"\S+")
WORD_BYTES = 4


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    found = []
    for factor in (base, pow(base, -1, 1 << 64)):
        out = np.full(n, factor, np.uint64)
        out[0] = 1
        found.append(np.multiply.accumulate(out))
    return tuple(found)


def sliding(values: np.ndarray, width: int, reduce: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each `width` neighbouring values, from running ones in blocks of that width."""
    n = len(values)
    padded = np.concatenate((values, np.repeat(values[-1:], -n % width))).reshape(-1, width)
    ahead = reduce.accumulate(padded, axis=1).ravel()
    behind = reduce.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return reduce(behind[:n - width + 1], ahead[width - 1:n])


def pieces_of(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts that lie end to end in `data`: first place, number of places, key and whether the
    smallest stretch stands twice in one string or in overlapping ones, so that a piece may repeat itself."""
    inner = max(1, length // 3)
    width = length - inner + 1
    power, inverse = powers(CHUNK + 2 * length + 2) if len(data) < CHUNK + 2 * length else powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    mark = (sums[inner:] - sums[:-inner]) * inverse[:len(data) - inner + 1]
    mark ^= mark >> np.uint64(31)
    mark *= np.uint64(0xD6E8FEB86659FD93)
    mark ^= mark >> np.uint64(32)
    least = sliding(mark, width, np.minimum)
    # Places whose string would reach into the next text start none.
    valid = np.ones(len(least), bool)
    for end in ends[:-1].tolist():
        valid[max(0, end - length + 1):end] = False
    fresh_key = np.append(True, (least[1:] != least[:-1]) | ~valid[:-1])
    first = np.flatnonzero(fresh_key & valid)
    if not len(first):
        return first, first, first.view(np.uint64), first.astype(bool)
    run = np.cumsum(fresh_key & valid) - 1
    count = np.bincount(run[valid], minlength=len(first))
    # A stretch is chosen if it is the smallest of any string around it. Two that are equal and at most `width` apart
    # leave no place between them for another key, so one piece holds both.
    held = np.concatenate((np.zeros(width - 1, np.uint64), np.where(valid, least, 0), np.zeros(width - 1, np.uint64)))
    chosen = np.flatnonzero(sliding(held, width, np.maximum) == mark)
    again = (mark[chosen[1:]] == mark[chosen[:-1]]) & (chosen[1:] - chosen[:-1] <= width)
    at = np.maximum(chosen[1:][again] - width + 1, 0)
    twice = np.zeros(len(first), bool)
    for shift in (at, np.minimum(chosen[:-1][again], len(run) - 1)):
        twice[run[shift]] = True
    return first, count, least[first], twice


def text_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Pieces of every text of (row_a, row_b, text): row_a, row_b, first, places, key, content, seen."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).cast(pa.binary())
            group: list[tuple[int, int, bytes]] = []
            size = 0
            for row in range(len(rows)):
                text = rows[row].as_py() or b""
                # A long text is read in blocks that overlap by one string less one byte.
                for at in range(0, len(text) - length + 1, CHUNK):
                    part = text[at:at + CHUNK + length - 1]
                    if group and size + len(part) > CHUNK + length:
                        yield gathered(batch, group)
                        group, size = [], 0
                    group.append((row, at, part))
                    size += len(part)
            if group:
                yield gathered(batch, group)

    def gathered(batch: pa.RecordBatch, group: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = b"".join(part for _, _, part in group)
        ends = np.cumsum([len(part) for _, _, part in group])
        first, places, key, twice = pieces_of(np.frombuffer(data, np.uint8), ends, length)
        owner = np.searchsorted(ends, first, side="right")
        row, at = np.array([g[0] for g in group]), np.array([g[1] for g in group])
        starts = ends - np.array([len(part) for _, _, part in group])
        digest = xxhash.xxh3_64_intdigest
        content = [digest(data[a:b]) for a, b in zip(first.tolist(), (first + places + length - 1).tolist(), strict=True)]
        return pa.record_batch(
            [
                batch.column(0).take(pa.array(row[owner])), batch.column(1).take(pa.array(row[owner])), pa.array(first - starts[owner] + at[owner]), pa.array(places),
                pa.array(key.view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64)),
                pa.array(1 + twice.astype(np.int64)),
            ],
            names=["row_a", "row_b", "first", "places", "key", "content", "seen"],
        )

    return texts.mapInArrow(
        cut, "row_a long, row_b long, first long, places long, key long, content long, seen long"
    )


def repeated_places(pieces: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each piece, the ranges of places whose string of `length` bytes starts elsewhere in the pieces too."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes + 1)
    # Bytes are raised by two; 1 ends a piece and 0 the text.
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int16) + 2
    text[ends - 1], text[-1] = 1, 0
    starts = ends - sizes - 1
    begins = np.zeros(len(text), bool)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends - length, -1)
    begins[:] = np.cumsum(change[:-1]) > 0
    order = suffix_order(text, 258)
    order = np.array(order[begins[order]])
    sums, inverse = running_hash(text)
    prefix = stretch_hash(sums, inverse, order, order + length)
    same = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(np.append(False, repeated).astype(np.int8)))
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    owner = np.searchsorted(ends, edges[::2], side="right")
    for piece, a, b in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        found[piece].append((a - int(starts[piece]), b - int(starts[piece])))
    return found


def sorted_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated places of the distinct pieces (key, content, copies, data) with one copy: key, content, ranges."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ranges = repeated_places([row[3] for row in rows], length)
            found = [
                (key, content, [{"a": a, "b": b} for a, b in places])
                for (key, content, copies, _), places in zip(rows, ranges, strict=True) if copies == 1 and places
            ]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))]
            return pa.record_batch([pa.array(*c) for c in zip(columns, kinds)], names=["key", "content", "ranges"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD_BYTES and row[0] != rows[-1][0]:
                    yield flush()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield flush()

    dealt = pieces.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(search, "key long, content long, ranges array<struct<a:bigint,b:bigint>>")


def counted_places(pieces: DataFrame, length: int) -> DataFrame:
    """What `sorted_shards` finds, for keys with much text: strings are counted by key and hash, in as many tasks as needed."""

    def hashed(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sums, inverse = running_hash(np.frombuffer(b"".join(row[3] for row in rows), np.uint8))
        sizes = np.array([len(row[3]) for row in rows])
        places = sizes - length + 1
        place = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
        start = place + np.repeat(np.cumsum(sizes) - sizes, places)
        string = stretch_hash(sums, inverse, start, start + length).view(np.int64)
        columns = [np.repeat(np.array([row[i] for row in rows], np.int64), places) for i in range(3)]
        return pa.record_batch(
            [pa.array(c) for c in (*columns, place, string)], names=["key", "content", "copies", "place", "string"]
        )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                size += len(row[3])
                if size > SHARD_BYTES // 4:
                    yield hashed(rows)
                    rows, size = [], 0
            if rows:
                yield hashed(rows)

    each = pieces.mapInArrow(strings, "key long, content long, copies long, place long, string long")
    # Read from a table of its own, so that the join can split up a string that very many pieces share.
    repeated = stored(each.groupBy("key", "string").count().filter("count > 1").select("key", "string"), "repeated-strings")
    places = each.filter("copies = 1").join(repeated, ["key", "string"], "left_semi").groupBy("key", "content").agg(
        F.array_sort(F.collect_list("place")).alias("places"))
    # Neighbouring places make one range: from those without one before them to those without one after.
    first = F.array_except("places", F.transform("places", lambda p: p + 1))
    last = F.array_except("places", F.transform("places", lambda p: p - 1))
    ranges = F.zip_with(first, last, lambda a, b: F.struct(a.alias("a"), (b + 1).alias("b")))
    return places.select("key", "content", ranges.alias("ranges"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Byte ranges to remove from each row of (row_a, row_b, text): row_a, row_b, spans."""
    texts = texts.filter(F.octet_length("text") >= length)
    pieces = stored(text_pieces(texts, length), "pieces")
    differ = F.min("content") != F.max("content")
    keys = pieces.groupBy("key").agg(
        F.sum("seen").alias("total"), differ.alias("differ"),
        (differ & (F.sum(F.col("places") + length - 1) > KEY_BYTES)).alias("large"),
    ).filter("total > 1").drop("total")
    shared = stored(pieces.join(keys, "key"), "shared-pieces")
    distinct = shared.groupBy("key", "content", "differ", "large").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_a", "row_b", "first", "places")).alias("at")
    ).select("key", "content", "differ", "large", "copies", "at.*")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("places").alias("b")))
    equal = distinct.filter("copies > 1").select("key", "content", whole.alias("ranges"))
    # A piece alone under its key can still repeat itself; copies take part for what other pieces share with them.
    data = F.expr(f"substring(cast(text as binary), cast(first + 1 as int), cast(places + {length - 1} as int))")
    # Rows that repeat give a piece several times, all where the join has put them.
    read = distinct.filter("differ or copies = 1").join(texts, ["row_a", "row_b"]).select(
        "row_a", "row_b", "key", "content", "copies", data.alias("data"), "large"
    ).dropDuplicates(["row_a", "row_b", "key", "content"]).drop("row_a", "row_b")
    read = stored(read, "differing-pieces")
    found = equal.unionByName(sorted_shards(read.filter("not large").drop("large"), length)).unionByName(
        counted_places(read.filter("large").drop("large"), length))
    spans = F.transform("ranges", lambda r: F.struct(
        (F.col("first") + r["a"]).alias("start"), (F.col("first") + r["b"] + length - 1).alias("stop")
    ))
    return shared.join(found, ["key", "content"]).select("row_a", "row_b", spans.alias("spans")).groupBy(
        "row_a", "row_b").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def word_codes(texts: DataFrame) -> DataFrame:
    """(row_a, row_b, text) with `WORD_BYTES` bytes of hash in place of each word, so that words count alike."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).cast(pa.binary())
            codes = [b"".join(map(xxhash.xxh32_digest, (row.as_py() or b"").split())) for row in rows]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(codes, pa.binary())], names=batch.schema.names)

    return texts.mapInArrow(encode, "row_a long, row_b long, text binary")


def passage_spans(text: bytes, passages: list[dict[str, int]]) -> list[dict[str, int]]:
    """Byte ranges of `passages`, given as ranges of word codes; the space after a passage goes with it."""
    if not passages:
        return []
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    return [{"start": starts[-(-p["start"] // WORD_BYTES)], "stop": starts[p["stop"] // WORD_BYTES]} for p in passages]


def cut_out(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of maximal removed runs."""
    kept, at, runs, removed = [], 0, 0, 0
    last = -1
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if start > last:
            kept.append(text[at:start])
            runs += 1
            last = start
        removed += max(0, stop - max(last, start))
        last = max(last, stop)
        at = last
    return b"".join(kept) + text[at:], removed, runs


def with_cuts(
    docs: DataFrame, id_column: str, text_column: str, length: int, words: int | None = None
) -> tuple[DataFrame, str]:
    """`docs` with a struct of kept, n_removed and n_spans, and the name of that column, which is new to `docs`."""
    # Two hashes of id and text name a row; rows equal in both lose the same bytes.
    names = "row_a", "row_b", "spans", "passages", "result"
    one, two, spans, passages, result = (fresh(docs, name) for name in names)
    marked = docs.withColumn(one, F.xxhash64(id_column, text_column)).withColumn(two, F.xxhash64(text_column, id_column))
    texts = marked.select(F.col(one).alias("row_a"), F.col(two).alias("row_b"), F.col(text_column).alias("text"))
    joined = marked.join(repeated_spans(texts, length).toDF(one, two, spans), [one, two], "left")
    found_in = [F.col(text_column), F.col(spans)]
    if words:
        shared = repeated_spans(word_codes(texts), words * WORD_BYTES).toDF(one, two, passages)
        joined = joined.join(shared, [one, two], "left")
        found_in.append(F.col(passages))

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array, *passages: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), *(p.to_pylist() for p in passages), strict=True)
        found = [cut_out(t or b"", (s or []) + passage_spans(t or b"", p[0] if p else [])) for t, s, *p in rows]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["kept", "n_removed", "n_spans"],
        )

    return joined.withColumn(result, cut(*found_in)).select(*own_columns(docs), result), result


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400
) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and `kept` (binary) to every row of `docs`.

    Removes each UTF-8 byte that is covered by a string of `length` bytes which also starts elsewhere, in the same
    text or another; all such places are cut, judged on the text as it came. Null texts count as empty, texts
    shorter than `length` stay whole, and rows that repeat count as copies of each other. Columns that already have
    one of the four names are replaced.
    """
    cut, result = with_cuts(docs, id_column, text_column, length)
    return cut.select(
        *own_columns(docs, without=("n_bytes", "n_removed", "n_spans", "kept")),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        f"{result}.n_removed", f"{result}.n_spans", f"{result}.kept",
    )


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without those of characters that a cut has split."""

    @F.arrow_udf("string")
    def decode(kept: pa.Array) -> pa.Array:
        return pa.array([t.decode(errors="ignore") for t in kept.to_pylist()], pa.string())

    return decode(F.col(column))


def drop_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400,
    size_column: str | None = None, words: int | None = None,
) -> DataFrame:
    """The rows of `docs` with repeated strings cut out of their text; see `remove_repeats`.

    With `words`, passages of so many words that also stand elsewhere go too, however few bytes they have. Words are
    what stands between ASCII white space, which itself may differ between the copies of a passage.
    Characters that a cut splits are dropped. `size_column` names a column that holds the number of characters, to
    be kept right. Rows and columns stay, also rows whose text becomes empty; null texts stay null.
    """
    cut, result = with_cuts(docs, id_column, text_column, length, words)
    changed = F.col(f"{result}.n_removed") > 0

    cut = cut.withColumn(text_column, F.when(changed, whole_characters(f"{result}.kept")).otherwise(F.col(text_column)))
    if size_column:
        cut = cut.withColumn(size_column, F.when(changed, F.length(text_column)).otherwise(F.col(size_column)))
    return cut.select(*own_columns(docs))
