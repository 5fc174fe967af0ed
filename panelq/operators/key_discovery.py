"""Column sets that nearly identify a row or nearly determine another column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.session import cut_lineage

Rule = tuple[tuple[str, ...], str | None]

BLOCK_ROWS = 1 << 18
MOST_BROADCAST = 1 << 22  # repeated groups as 64-bit hashes: some 100 MB


def key_errors(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows to remove so that no two agree on `columns`."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).agg(F.sum(F.col("rows") - 1).alias("removed"))


def dependency_errors(df: DataFrame, columns: tuple[str, ...], dependent: str) -> DataFrame:
    """Rows to remove so that those which agree on `columns` also agree on `dependent`."""
    counts = df.groupBy(*columns, dependent).agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy(*columns).agg((F.sum("rows") - F.max("rows")).alias("more")).agg(F.sum("more").alias("removed"))


def least_removed(hashed: DataFrame, rules: list[tuple[tuple[int, ...], int | None]], enough: float) -> list[int]:
    """Rows that have to go at least for each rule: those that have to go inside blocks of rows, wherever these lie.

    Rows of different blocks that break a rule only add to that, so a rule that fails here fails on the table. Nothing is
    shuffled. A task leaves a rule alone once it has found `enough` rows to remove.
    """

    def removed_in_block(values: list[np.ndarray], rules: list[tuple[tuple[int, ...], int | None]]) -> list[int]:
        """Rows of a block to remove for each rule, whose columns are given by number."""
        groups = {(): np.zeros(len(values[0]), np.int64)}

        def group(columns: tuple[int, ...]) -> np.ndarray:
            if columns not in groups:
                last = group(columns[-1:]) if len(columns) > 1 else None
                keys = values[columns[0]] if last is None else group(columns[:-1]) * (last.max() + 1) + last
                groups[columns] = np.unique(keys, return_inverse=True)[1]
            return groups[columns]

        removed = []
        for columns, dependent in rules:
            if dependent is None:
                kept = group(columns).max() + 1
            else:
                width = group((dependent,)).max() + 1
                pairs, rows = np.unique(group(columns) * width + group((dependent,)), return_counts=True)
                kept = np.maximum.reduceat(rows, np.flatnonzero(np.diff(pairs // width, prepend=-1))).sum()
            removed.append(len(values[0]) - int(kept))
        return removed

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = np.zeros(len(rules), np.int64)

        def add(block: list[pa.RecordBatch]) -> None:
            left = np.flatnonzero(removed <= enough)
            if block and len(left):
                table = pa.Table.from_batches(block)
                removed[left] += removed_in_block([c.to_numpy() for c in table.columns], [rules[i] for i in left])

        block, size = [], 0
        for batch in batches:
            if batch.num_rows:
                block.append(batch)
                size += batch.num_rows
            if size >= BLOCK_ROWS:
                add(block)
                block, size = [], 0
        add(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rules))), pa.array(removed)], names=["number", "removed"])

    found = hashed.mapInArrow(count, "number long, removed long").groupBy("number").agg(F.sum("removed").alias("removed"))
    by_number = {r["number"]: r["removed"] for r in found.collect()}
    return [by_number.get(i, 0) for i in range(len(rules))]


def in_repeated_groups(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows that may agree with another one on `columns`: the only ones that can break a rule.

    Groups are told apart by a hash, so a few other rows may stay, which changes no count of rows to remove. Where very many
    groups repeat, all rows stay.
    """
    if not columns:
        return df
    group = F.xxhash64(*columns)
    repeated = cut_lineage(df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("_group"))
    if repeated.count() > MOST_BROADCAST:
        return df
    return df.withColumn("_group", group).join(F.broadcast(repeated), "_group", "left_semi").drop("_group")


def discover_keys(df: DataFrame, most_error: float = 0.01) -> DataFrame:
    """One row per smallest column set that is accepted as a key (dependent null) or as determining a column.

    The error is the least share of rows to remove for the rule to hold on the others; up to `most_error` it is accepted. Nulls
    equal each other, and so do NaNs. The set is empty where a column is nearly constant. An empty table gives no row.

    Sets are tried from small to large, and never those that hold an accepted one. One pass over the table for each size
    rules out the sets that fail within blocks of rows already; the rest are counted exactly, on the rows whose group repeats.
    The work doubles with each column, so this is for tables of up to about ten.
    """
    names = sorted(df.columns)
    hashed = df.select(*[F.xxhash64(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)])
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    total = sum(sizes)

    found: list[tuple[list[str], str | None, float]] = []
    accepted: dict[str | None, list[set[str]]] = {c: [] for c in (None, *names)}
    for size in range(len(names) + 1 if total else 0):
        rules: list[Rule] = [
            (columns, dependent)
            for columns in combinations(names, size) for dependent in (None, *names)
            if dependent not in columns and not any(known <= set(columns) for known in accepted[dependent])
        ]
        if not rules:
            continue
        numbered = [(tuple(map(names.index, c)), None if d is None else names.index(d)) for c, d in rules]
        least = least_removed(hashed, numbered, 2 * most_error * total / len(sizes))
        tried = [rule for rule, removed in zip(rules, least, strict=True) if removed / total <= most_error]
        for columns in dict.fromkeys(c for c, _ in tried):
            rows = in_repeated_groups(df, columns)
            dependents = [d for c, d in tried if c == columns]
            exact = [
                (key_errors(rows, columns) if d is None else dependency_errors(rows, columns, d)).withColumn("number", F.lit(i))
                for i, d in enumerate(dependents)
            ]
            for row in reduce(DataFrame.union, exact).collect():
                error = (row["removed"] or 0) / total
                if error <= most_error:
                    dependent = dependents[row["number"]]
                    found.append((list(columns), dependent, error))
                    accepted[dependent].append(set(columns))
    return df.sparkSession.createDataFrame(found, "determinant array<string>, dependent string, error double")
