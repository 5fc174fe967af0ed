"""Approximate nearest neighbours by inner product with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of equal size with few edges
between them, and a small network learns to tell from a vector in which partitions its neighbours lie. Every
vector is then stored in its most probable partition, and a query searches the few partitions that are
together probable enough, where candidates are scored exactly. Partitions that are still large are split in the
same way, level by level.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelq.llm.storage import stored

BLOCK_ROWS = 8192
FANOUT = 32  # partitions that one router tells apart at most


class Router(NamedTuple):
    """A network with one hidden layer that gives the probability of each partition."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        scores = np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product for each row, itself left out."""
    k = min(k, len(x) - 1)
    found = np.empty((len(x), k), np.int64)
    for at in range(0, len(x), 1024):
        scores = x[at:at + 1024] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found[at:at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else 0
    return found


def balanced_partition(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Partition of the graph into parts of nearly equal size.

    Starts from balanced cuts along the main direction of each half and then moves every row towards the
    partition of most of its neighbours; where too many want the same one, those with most neighbours go first.
    """
    part, size = np.zeros(len(x), np.int64), 1
    rng = np.random.default_rng(seed)
    while size < parts:
        for p in range(size):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                centred = x[rows] - x[rows].mean(axis=0)
                axis = rng.normal(size=x.shape[1])
                for _ in range(8):
                    axis = centred.T @ (centred @ axis)
                    axis /= np.linalg.norm(axis) + 1e-30
                part[rows[np.argsort(centred @ axis)[len(rows) // 2:]]] = p + size
        size *= 2
    room = int(np.ceil(1.1 * len(x) / size))
    for _ in range(rounds):
        pull = np.zeros((len(x), size))
        np.add.at(pull, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph.ravel()]), 1)
        np.add.at(pull, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        pull[np.arange(len(x)), part] += 0.5
        moved, free, open_rows = part.copy(), np.full(size, room), np.ones(len(x), bool)
        while open_rows.any():
            rows = np.flatnonzero(open_rows)
            want = np.where(free > 0, pull[rows], -1).argmax(axis=1)
            order = np.lexsort((-pull[rows, want], want))
            place = np.arange(len(rows)) - np.searchsorted(want[order], want[order])
            taken = order[place < free[want[order]]]
            moved[rows[taken]] = want[taken]
            free -= np.bincount(want[taken], minlength=size)
            open_rows[rows[taken]] = False
        part = moved
    return part


def learn_router(x: np.ndarray, parts: int, k: int = 20, hidden: int = 128, epochs: int = 30, seed: int = 5) -> Router:
    """Partition the rows of `x` and learn where the neighbours of a vector lie; `parts` is a power of two."""
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(x, k)
    part = balanced_partition(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph.ravel()]), 1)
    np.add.at(target, (np.arange(len(x)), part), 1)
    target /= target.sum(axis=1, keepdims=True)
    scale = 1 / (x.std() + 1e-30)
    params = [
        rng.normal(0, scale / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, 1 / np.sqrt(hidden), (hidden, parts)), np.zeros(parts),
    ]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            inner = np.maximum(x[rows] @ params[0] + params[1], 0)
            error = (Router(*params).chances(x[rows]) - target[rows]) / len(rows)
            back = (error @ params[2].T) * (inner > 0)
            grads = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s, rate in zip(params, grads, mean, square, (scale, 1, 1, 1), strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.003 * rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-12)
    return Router(*params)


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    wrong = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~wrong & F.exists(vector, lambda v: v != 0)


def best_of_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows for each query, scored in double precision; ties go to the smaller id.

    Either side can be empty: no query may ask for a partition, and a partition can hold no row.
    """
    if not queries.num_rows or not rows.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    order = np.argsort(rows["id"].to_numpy())
    ids, x = rows["id"].to_numpy()[order], matrix(rows["vector"].combine_chunks())[order]
    query_ids, q = queries["id"].to_numpy(), matrix(queries["vector"].combine_chunks())
    found = []
    for at in range(0, len(q), 256):
        scores = q[at:at + 256] @ x.T
        scores[ids[None, :] == query_ids[at:at + 256, None]] = -np.inf
        least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        # Products of a block can differ in the last bits by place; what is close is summed again, row by row.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        for i, query in enumerate(query_ids[at:at + 256].tolist()):
            near = np.flatnonzero((scores[i] >= least[i] - slack[i]) & (ids != query))
            exact = (x[near] * q[at + i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table([pa.array(c) for c in columns], names=["query_id", "id", "score"])


def in_blocks(rows: DataFrame, routers: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], fields: str) -> DataFrame:
    """Apply `step` to the rows of every partition and its router, in blocks of bounded size."""
    blocks = rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = rows.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    sent = routers.join(blocks, "part").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt, sent = (df.drop("blocks").groupBy("part", "block") for df in (dealt, sent))
    return dealt.cogroup(sent).applyInArrow(step, fields)


def router_width(x: np.ndarray) -> int:
    """Number of partitions, a power of two, that a router learned from the rows of `x` tells apart."""
    return min(FANOUT, 1 << max(0, int(np.log2(max(1, len(x) // 64)))))


def learn_part(rows: pa.Table) -> pa.Table:
    """The router that splits one partition, learned from a sample of its rows."""
    x = np.unique(matrix(rows["vector"].combine_chunks()), axis=0)
    router = pickle.dumps(learn_router(x, router_width(x)))
    return pa.table({"part": rows["part"].slice(0, 1), "router": pa.array([router], pa.binary())})


def chances_below(rows: pa.Table, routers: pa.Table) -> tuple[int, np.ndarray]:
    """Number of the first partition below that of the rows, and the chance of each partition there for every row."""
    router = pickle.loads(routers["router"][0].as_py())
    return (rows["part"][0].as_py() + 1) * FANOUT, router.chances(matrix(rows["vector"].combine_chunks()))


def place(rows: pa.Table, routers: pa.Table) -> pa.Table:
    """Move rows to the most probable partition below theirs."""
    first, found = chances_below(rows, routers)
    return pa.table({"id": rows["id"], "vector": rows["vector"], "part": pa.array(first + found.argmax(axis=1), pa.int64())})


def spread(rows: pa.Table, routers: pa.Table) -> pa.Table:
    """Deal the chance that a query has in a partition out to the partitions below it."""
    if not rows.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "part": pa.array([], pa.int64()), "chance": pa.array([], pa.float64())})
    first, found = chances_below(rows, routers)
    below = np.tile(np.arange(first, first + found.shape[1]), len(found))
    chance = (found * rows["chance"].to_numpy()[:, None]).ravel()
    return pa.table({"id": np.repeat(rows["id"].to_numpy(), found.shape[1]), "part": below, "chance": chance})


def likely_parts(asked: DataFrame, sizes: DataFrame, k: int, coverage: float) -> DataFrame:
    """The most probable partitions of every query, until they have `coverage` of its chances and over k rows."""
    every = Window.partitionBy("id")
    before = every.orderBy(F.desc("chance"), "part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    rows = asked.join(sizes, "part").select(
        "id", "part", "chance", (so_far("chance") < coverage * F.sum("chance").over(every)).alias("open"),
        (so_far("held") <= k).alias("few"),
    )
    return rows.filter("open or few").select("id", "part", "chance")


def nearest(
    vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 20,
    part_rows: int = 65_536, sample: int = 12_000, coverage: float = 0.97,
) -> DataFrame:
    """The k nearest other rows of every query found: query_id, rank from 1, the id column, score.

    Partitions with over `part_rows` rows are split again, each by a router of its own, so that a query is compared
    with about as many rows however large the table is. A router learns from at most `sample` rows. Each query
    searches its most probable partitions until they have `coverage` of the probability and hold more than k rows.
    Vectors that are null, zero, not finite or of another length than most take no part. `vectors` needs a
    whole-number id, unique per row.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query")
    ).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    taught = rows.select("vector").orderBy(F.xxhash64("id")).limit(sample).collect()
    if not taught:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    sizes = [len(r["vector"]) for r in taught]
    width = max(set(sizes), key=sizes.count)
    x = np.unique(np.array([r["vector"] for r in taught if len(r["vector"]) == width], np.float64), axis=0)
    router = learn_router(x, router_width(x))
    rows = rows.filter(F.size("vector") == width)

    @F.arrow_udf("array<double>")
    def chances(batch: pa.Array) -> pa.Array:
        found = router.chances(matrix(batch)) if len(batch) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    # Of equal vectors only those with the k + 1 smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    candidates = candidates.withColumn("chances", chances("vector")).select(
        "id", "vector", (F.array_position("chances", F.array_max("chances")) - 1).alias("part")
    )
    candidates = stored(candidates, "vectors")
    queries = rows.filter("is_query").select("id", "vector")
    asked = queries.select("id", F.posexplode(chances("vector")).alias("part", "chance")).withColumn("part", F.col("part").cast("long"))
    sizes = stored(candidates.groupBy("part").agg(F.count("*").alias("held")), "sizes")
    asked = likely_parts(asked, sizes, k, coverage)
    largest, before = sizes.agg(F.max("held")).first()[0], None
    while largest > part_rows and largest != before:  # a partition that no router can divide is searched as it is
        large = sizes.filter(F.col("held") > part_rows).select("part")
        crowded = candidates.join(large, "part", "left_semi")
        picked = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("id")))
        taught = crowded.withColumn("pick", picked).filter(F.col("pick") <= sample).drop("pick")
        routers = stored(taught.groupBy("part").applyInArrow(learn_part, "part long, router binary"), "routers")
        placed = in_blocks(crowded, routers, place, "id long, vector array<float>, part long")
        candidates = stored(candidates.join(large, "part", "left_anti").unionByName(placed), "vectors")
        sizes = stored(candidates.groupBy("part").agg(F.count("*").alias("held")), "sizes")
        asked = stored(asked, "queries")
        wide = asked.join(large, "part", "left_semi").join(queries, "id")
        below = in_blocks(wide, routers, spread, "id long, part long, chance double")
        asked = likely_parts(asked.join(large, "part", "left_anti").unionByName(below), sizes, k, coverage)
        largest, before = sizes.agg(F.max("held")).first()[0], largest
    asked = stored(asked.join(queries, "id").select("id", "vector", "part"), "queries")

    # A partition is searched in blocks of bounded size: every block of rows meets every block of queries.
    blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks")).join(sizes, "part").select(
        "part", "query_blocks", F.ceil(F.col("held") / BLOCK_ROWS).alias("row_blocks")
    )
    blocks = stored(blocks, "blocks")

    def dealt(df: DataFrame, own: str, other: str) -> GroupedData:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        df = df.join(blocks, "part").withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s")).withColumn(other, every)
        return df.select("id", "vector", "part", "row_block", "query_block").groupBy("part", "row_block", "query_block")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return best_of_block(queries, rows, k)

    found = dealt(asked, "query_block", "row_block").cogroup(dealt(candidates, "row_block", "query_block"))
    found = found.applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
