"""Packing of tokenised documents into training sequences of fixed length.

Only the lengths decide how documents fit together, and there are at most as many different lengths as a
sequence has tokens. So the driver solves the packing on the table of lengths and counts, whatever the
corpus, by bin completion: it takes the largest length left, enumerates the fillings of the rest of the
sequence that no other filling dominates, tries those with the least waste first, and uses each for as many
sequences as the counts allow. The first descent gives a best-fit solution; the search then backtracks for a
better one as long as the waste leaves room below the best known, up to a fixed number of further steps.

Documents find their place by their number among the pieces of the same length. Numbers are counted per
partition and shifted by the counts of earlier partitions, so no piece is sorted.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelq.llm.byte_bpe import SPLIT_PATTERN, rank_file
from panelq.llm.storage import fresh, own_columns, stored

Filling = list[tuple[int, int]]  # (length, how often), largest first


def byte_level_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file whose ids follow the order of its merges.

    Such files spell each byte as a printable character: itself where it is printable, else the next free
    one from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(tokenizer_json)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pieces of at most `capacity` tokens: id, piece, start, length and ids (32-bit little-endian, as binary).

    Each document is encoded whole and closed with `end_id`; a null text is an empty one. Only documents over
    `capacity` are cut, into full pieces after a first one that may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(docs, tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u4").tobytes() + end
                total = len(tokens) // 4
                stops = range(total - (total - 1) // capacity * capacity, total + 1, capacity)
                at = 0
                for number, stop in enumerate(stops):
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(stop - at)
                    ids.append(tokens[4 * at:4 * stop])
                    at = stop
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                ],
                names=[id_column, "piece", "start", "length", "ids"],
            )

    narrow = docs.select(F.col(id_column), F.col(text_column))
    schema = T.StructType([T.StructField(id_column, narrow.schema[0].dataType)]).add("piece", T.IntegerType()).add(
        "start", T.LongType()).add("length", T.LongType()).add("ids", T.BinaryType())
    return narrow.mapInArrow(cut, schema)


def fillings(lengths: list[int], counts: dict[int, int], room: int, fullest: bool, most: int = 256) -> list[tuple[int, Filling]]:
    """Fillings of `room` as (waste, filling), least waste first, out of the first `most` tried.

    Large lengths are tried first, each from as often as it fits down to not at all, until nothing is wasted. A filling
    is dropped if a free item still fits, or if two of its items could give way to one free item that takes no less room.
    With `fullest`, a length is taken as often as it fits or not at all.
    """
    found: list[tuple[int, Filling]] = []
    tried = 0

    def extend(room: int, below: int, chosen: Filling, free: int) -> None:
        """`free` is the smallest length passed over so far of which an item is left."""
        nonlocal tried
        at = bisect_right(lengths, min(room, below)) - 1
        if at < 0:
            tried += 1
            if room < free:
                found.append((room, list(chosen)))
            return
        for length in reversed(lengths[:at + 1]):
            fits = min(counts[length], room // length)
            for often in range(fits, fits - 1 if fullest else 0, -1):
                chosen.append((length, often))
                extend(room - often * length, length - 1, chosen, length if often < counts[length] else free)
                chosen.pop()
                if tried >= most or found and not found[-1][0]:
                    return
            free = length

    extend(room, room, [], room + 1)
    used = lambda filling: [length for length, often in filling for _ in range(min(often, 2))][:12]

    def dominated(waste: int, filling: Filling) -> bool:
        items, own = used(filling), {length for length, _ in filling}
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                at = bisect_right(lengths, a + b + waste) - 1
                if at >= 0 and lengths[at] >= a + b and lengths[at] not in own:
                    return True
        return False

    found.sort(key=lambda f: (f[0], len(f[1])))
    return [f for f in found if not dominated(*f)] or found[:1]


def complete_bins(counts: dict[int, int], capacity: int, steps: int = 2_000) -> list[tuple[int, Filling]]:
    """Fillings of whole sequences with the number of sequences each is used for, as few in all as found.

    Fillings that take each length as often as it fits use up large groups well, others waste less. So both are searched,
    and the search ends early when the total reaches the bound that no packing can beat. `steps` bounds each search for
    better packings once its first is complete.
    """
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    used = lambda plan: sum(times for times, _ in plan)
    best = search(counts, capacity, steps, fullest=True)
    return best if used(best) == least else min(best, search(counts, capacity, steps, fullest=False), key=used)


def search(counts: dict[int, int], capacity: int, steps: int, fullest: bool) -> list[tuple[int, Filling]]:
    """The best packing found by depth-first search over the fillings of the sequence that holds the largest length left."""
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best: list[tuple[int, Filling]] = []
    best_size = float("inf")

    def choices(left: dict[int, int]) -> list[tuple[int, Filling]]:
        lengths = sorted(left)
        top = lengths[-1]
        rest = dict(left)
        rest[top] -= 1
        if not rest[top]:
            del rest[top]
            lengths.pop()
        options = []
        for waste, filling in fillings(lengths, rest, capacity - top, fullest):
            merged = dict(filling)
            merged[top] = merged.get(top, 0) + 1
            options.append((waste, sorted(merged.items(), reverse=True)))
        return options[::-1]  # the best is taken from the end

    # Each level: what is left, the options not tried yet, waste and sequences so far.
    stack = [(dict(counts), choices(counts) if counts else [], 0, 0)]
    taken: list[tuple[int, Filling]] = []
    while stack and counts and (steps > 0 or not best):
        left, options, wasted, size = stack[-1]
        if not options:
            stack.pop()
            if taken:
                taken.pop()
            continue
        steps -= bool(best)
        waste, filling = options.pop()
        times = min(left[length] // often for length, often in filling)
        wasted, size = wasted + waste * times, size + times
        if best and wasted > (best_size - 1) * capacity - total:
            continue
        left = dict(left)
        for length, often in filling:
            left[length] -= often * times
            if not left[length]:
                del left[length]
        taken.append((times, filling))
        if left:
            stack.append((left, choices(left), wasted, size))
            continue
        if size < best_size:
            best, best_size = list(taken), size
        taken.pop()
        if best_size == least:
            break
    return best


def slots(plan: list[tuple[int, Filling]]) -> np.ndarray:
    """Where pieces go: rows (length, first number, first sequence, offset, pieces per sequence), sorted."""
    rows, next_number, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, often in filling:
            first = next_number.get(length, 0)
            rows.append((length, first, sequence, offset, often))
            next_number[length] = first + often * times
            offset += often * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to a table with a column `length` from 1 to `capacity`.

    Pieces of one sequence lie end to end from offset 0 and never overlap. Every row is placed once, repeated
    rows too; an empty table gives an empty result. Columns that already have one of these two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    partition, nth, shift, slot = (fresh(pieces, name) for name in ("partition", "nth", "shift", "slot"))
    schema = T.StructType([*pieces.schema.fields]).add(partition, T.IntegerType()).add(nth, T.LongType())
    length_at = pieces.columns.index("length")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, own = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(length_at).to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.record_batch(
                [*batch.columns, pa.array(np.full(len(length), own, np.int32)), pa.array(number)],
                names=[*batch.schema.names, partition, nth],
            )

    numbered = stored(pieces.mapInArrow(count, schema), "pieces")
    parts = numbered.groupBy(partition, "length").count()
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = slots(complete_bins(counts, capacity))
    keys = table[:, 0] << 48 | table[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        row = table[np.searchsorted(keys, length << 48 | number, side="right") - 1]
        beyond = number - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + beyond // row[:, 4]), pa.array(row[:, 3] + beyond % row[:, 4] * length)],
            names=["sequence_id", "offset"],
        )

    earlier = Window.partitionBy("length").orderBy(partition).rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.withColumn(shift, F.coalesce(F.sum("count").over(earlier), F.lit(0))).select(partition, "length", shift)
    placed = numbered.join(shifts, [partition, "length"]).withColumn(slot, place("length", F.col(shift) + F.col(nth)))
    return placed.select(*own_columns(pieces), f"{slot}.sequence_id", f"{slot}.offset")
