"""Near-duplicate detection by SimHash fingerprints.

Fingerprints of 64 bits link if they differ in few bits. To find such pairs without comparing all, a
fingerprint is embedded as its bit counts in 32 segments of two bits. The Manhattan distance of two such
points is never above the Hamming distance of the fingerprints. The 32 coordinates are dealt into six
blocks: two points within Manhattan distance 3 agree on at least three blocks, so each point is entered
in one grid cell per choice of three blocks, and only points that meet in a cell are compared, first by
Manhattan distance, then exactly by the differing bits.

Rows with equal fingerprints are merged before the join, and a cell yields a chain of links that connects
the same fingerprints as all its pairs would, so large groups of copies do not multiply rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelq.llm.components import components
from panelq.llm.storage import stored

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
SEGMENTS = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text over XXH64 hashes of its word shingles; zero without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a very long text is counted in pieces
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def block_masks(max_bits: int) -> list[tuple[int, ...]]:
    """Segments of each block: twice as many blocks as bits may differ, at most one per segment."""
    blocks = min(SEGMENTS, 2 * max(1, max_bits))
    return [tuple(range(b, SEGMENTS, blocks)) for b in range(blocks)]


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Set bits in each two-bit segment, kept in the place of the segment."""
    low = np.uint64(0x5555555555555555)
    return (bits & low) + ((bits >> np.uint64(1)) & low)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts; each coordinate differs by 0, 1 or 2."""
    low = np.uint64(0x5555555555555555)
    mixed = a ^ b
    # Codes 0, 1, 2 differ by one if their low bits differ, else by two if their high bits do.
    high, ones = (mixed >> np.uint64(1)) & low, mixed & low
    return np.bitwise_count(ones) + 2 * np.bitwise_count(high & ~ones)


def grid_cells(points: DataFrame, max_bits: int) -> DataFrame:
    """One row (cell, point) for each grid cell of each fingerprint in column `point`."""
    blocks = block_masks(max_bits)
    masks = [
        np.uint64(sum(3 << (2 * s) for b in chosen for s in b))
        for chosen in combinations(blocks, max(0, len(blocks) - max_bits))
    ]

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            counts = segment_counts(bits)
            for number, mask in enumerate(masks):
                # An odd multiplier is reversible, so cells of one mask stay apart; the mask's number is mixed in.
                cell = (counts & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number)
                yield pa.record_batch([pa.array(cell.view(np.int64)), batch.column(0)], names=["cell", "point"])

    return points.select("point").mapInArrow(enter, "cell bigint, point bigint")


def links_of_cell(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the points of one cell as all its pairs of close points would.

    Walks from point to point over those not yet reached, so each point is linked once.
    """
    bits = np.unique(points).view(np.uint64)
    counts = segment_counts(bits)
    rest = np.arange(len(bits))
    froms, tos = [], []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = manhattan(counts[rest], counts[at]) <= max_bits
            near[near] = np.bitwise_count(bits[rest[near]] ^ bits[at]) <= max_bits
            found = rest[near]
            rest = rest[~near]
            froms.append(np.full(len(found), bits[at]))
            tos.append(bits[found])
            queue.extend(found.tolist())
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(froms or none).view(np.int64), np.concatenate(tos or none).view(np.int64)


def close_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that differ in at most `max_bits` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_of_rest, rest = None, np.zeros(0, np.int64)

        def flush(groups: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            links = [links_of_cell(g, max_bits) for g in groups if len(g) > 1]
            if links:
                src, dst = (np.concatenate(side) for side in zip(*links, strict=True))
                yield pa.record_batch([pa.array(src), pa.array(dst)], names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cells, found = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero(np.diff(cells)) + 1
            groups = np.split(found, cuts) if len(cuts) else [found]
            if cells[0] == cell_of_rest:
                groups[0] = np.concatenate((rest, groups[0]))
            else:
                groups.insert(0, rest)
            cell_of_rest, rest = cells[-1], groups.pop()
            yield from flush(groups)
        yield from flush([rest])

    cells = grid_cells(points, max_bits)
    return (
        cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "src bigint, dst bigint").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint and group of every document: id, fingerprint (bigint), component_id.

    Documents link if their fingerprints differ in at most `max_bits` bits, and a group is all that links
    reach; `component_id` is the smallest id in it. Null, empty and blank texts share fingerprint zero and
    link like any other. Repeated rows come back repeated; an empty table gives an empty result.
    """
    prints = stored(
        docs.select(F.col(id_column), fingerprint_column(F.col(text_column), shingle).alias("fingerprint")), "simhash"
    )
    points = stored(prints.groupBy(F.col("fingerprint").alias("point")).agg(F.min(id_column).alias("first")), "points")
    groups = components(points, close_links(points, max_bits))
    return prints.join(groups, prints["fingerprint"] == groups["point"]).select(
        id_column, "fingerprint", F.col("label").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """The documents without their near copies: of each group, the row with the smallest id stays.

    Of several rows with that id any one stays; rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle, max_bits)
    heads = groups.select(F.col("component_id").alias(id_column)).distinct()
    first = docs.join(heads, id_column, "left_semi").dropDuplicates([id_column])
    return first.unionByName(docs.filter(F.col(id_column).isNull()))
