"""Exact clustering of vectors around centroids, with most distances spared by a table of pivots.

Vectors are turned into whole numbers, so distances and means are exact and a run gives the same clusters on any
cluster. The distances from every vector to a few fixed pivots are stored once. By the triangle inequality, the
distance from a vector to a centroid is at least the difference between their distances to any pivot, so in each
round only the centroids whose lower bound is within reach of the best one found get an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.llm.storage import stored

LARGEST = 1 << 27  # components beyond it count as it, so that squared distances fit a long
SLACK = 1e-5  # more than the rounding error of a bound


class Centroids(NamedTuple):
    """Centroids as whole numbers, the pivots, and the distances between them."""

    points: np.ndarray
    pivots: np.ndarray

    def to_pivots(self) -> np.ndarray:
        return distances_to(self.points, self.pivots)


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point from one other, or from the one in its own row."""
    apart = points.astype(np.int64) - others
    return np.einsum("ij,ij->i", apart, apart)


def distances_to(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(squared(points, p)) for p in pivots], axis=1)


def assign(points: np.ndarray, to_pivots: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (of equally near ones the first) and the squared distance from it."""
    bound = np.zeros((len(points), len(centroids.points)))
    for own, theirs in zip(to_pivots.T, centroids.to_pivots().T, strict=True):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    start = bound.argmin(axis=1)
    nearest = start.copy()
    best = squared(points, centroids.points[start])
    for number, centroid in enumerate(centroids.points):
        left = np.flatnonzero((bound[:, number] <= np.sqrt(best) + SLACK) & (start != number))
        found = squared(points[left], centroid)
        closer = (found < best[left]) | ((found == best[left]) & (number < nearest[left]))
        nearest[left[closer]], best[left[closer]] = number, found[closer]
    return nearest, best


def choose_pivots(points: np.ndarray, most: int) -> np.ndarray:
    """Points that lie far apart: each next one has the greatest sum of distances from those before it."""
    chosen, total = [0], np.sqrt(squared(points, points[0]))
    while len(chosen) < min(most, len(points)):
        chosen.append(int(np.where(np.isin(np.arange(len(points)), chosen), -1, total).argmax()))
        total += np.sqrt(squared(points, points[chosen[-1]]))
    return points[chosen]


def rows_of(batch: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    whole = batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists_of(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(rows).ravel())


def cluster(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 8, rounds: int = 10,
    width: int = 64, scale: int = 1024, seed: int = 3, pivots: int = 8,
) -> DataFrame:
    """One row per usable vector: its id, cluster, distance (squared), cluster_inertia, inertia and centroid.

    A vector takes part if it has `width` components, none of them null or not finite; each component x becomes
    floor(scale * x). The first centroids are the vectors with the k smallest hashes of `seed` and id (all, if there are
    fewer; vectors without an id can join a cluster but not start one). Each round assigns every vector to the nearest
    centroid and moves each centroid to the floor of its vectors' mean; one without vectors stays. Rows that repeat
    count each time. Inertia is the sum of the distances of a cluster or of all, null where it passes the range of a
    long. An empty table gives an empty result. Only centroids, k rows a round, pass through the driver.
    """
    spark = vectors.sparkSession
    component_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(vector_column) == width) & F.forall(vector_column, component_ok)
    whole = F.transform(
        vector_column, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    )
    rows = vectors.filter(usable).select(F.col(id_column).alias("id"), whole.alias("point"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.filter("id is not null").select(digest.alias("digest"), "point").orderBy("digest", "point")
    first = np.array([r["point"] for r in first.limit(max(k, 256)).collect()], np.int64).reshape(-1, width)
    result = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(first):
        id_type = vectors.schema[id_column].dataType.simpleString()
        return spark.createDataFrame([], f"`{id_column}` {id_type}, {result}")
    fixed = choose_pivots(first, pivots)

    @F.arrow_udf("array<double>")
    def to_pivots(points: pa.Array) -> pa.Array:
        return lists_of(distances_to(rows_of(points, width), fixed))

    table = stored(rows.withColumn("to_pivots", to_pivots("point")), "pivot-table")

    def totals(centroids: Centroids) -> dict[int, tuple[int, int, list[int]]]:
        """Per cluster the number of vectors, their inertia and the sum of each component."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, inertia, sums = (np.zeros((k, *shape), np.int64) for shape in ((), (), (width,)))
            for batch in batches:
                points = rows_of(batch["point"], width)
                nearest, best = assign(points, rows_of(batch["to_pivots"], len(fixed)), centroids)
                for number in np.unique(nearest):
                    own = nearest == number
                    n[number] += own.sum()
                    inertia[number] += best[own].sum()
                    sums[number] += points[own].sum(axis=0, dtype=np.int64)
            columns = [pa.array(np.arange(k, dtype=np.int32)), pa.array(n), pa.array(inertia), lists_of(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "inertia", "sums"])

        parts = table.select("point", "to_pivots").mapInArrow(add, "cluster int, n long, inertia long, sums array<long>")
        exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
        found = parts.filter("n > 0").groupBy("cluster").agg(
            F.sum("n").alias("n"), exact("inertia"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")
        )
        return {r["cluster"]: (r["n"], int(r["inertia"]), r["sums"]) for r in found.collect()}

    centroids = Centroids(first[:k], fixed)
    for _ in range(rounds):
        moved = centroids.points.copy()
        for number, (n, _, sums) in totals(centroids).items():
            moved[number] = [total // n for total in sums]
        if (moved == centroids.points).all():
            break  # later rounds would change nothing
        centroids = Centroids(moved, fixed)

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def place(points: pa.Array, distances: pa.Array) -> pa.Array:
        nearest, best = assign(rows_of(points, width), rows_of(distances, len(fixed)), centroids)
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(best)], names=["cluster", "distance"])

    figures = {number: inertia for number, (_, inertia, _) in totals(centroids).items()}
    fits = lambda total: total if total < 1 << 63 else None
    clusters = [
        (number, fits(inertia), fits(sum(figures.values())), centroids.points[number].tolist())
        for number, inertia in figures.items()
    ]
    described = spark.createDataFrame(clusters, result.replace("distance long, ", ""))
    placed = table.select("id", place("point", "to_pivots").alias("found")).select("id", "found.*")
    # One row per cluster: bounded by k.
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
