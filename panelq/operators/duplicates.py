"""Repeated natural keys: counting, listing, comparing versions, and removing them.

Key-level work starts with `key_counts`, a hash aggregate with map-side
combine: a key that holds a third of the table collapses to one partial row
per input partition before the shuffle.  Per-zone and per-day figures are
then derived from that small table instead of joining back to the rows;
only operators that must return rows join, and they join the (usually small)
set of repeated keys, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.frames import join_on_key
from panelq.spec import DEFAULT_SPEC, PanelSpec


def key_counts(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "rows") -> DataFrame:
    """One row per key (null parts equal each other) with its row count."""
    return df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "rows") -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return key_counts(df, spec, name).filter(F.col(name) > 1)


def duplicate_rows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "copies") -> DataFrame:
    """Every row whose key repeats, originals included, with how many rows share its key.

    Rows meet their key's count in a plain join, whose hot keys adaptive execution splits.
    """
    counts = repeated_keys(df.select(*spec.key), spec, name)
    return join_on_key(df, counts, spec.key)


def duplicates_per_entity(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity with a repeated key: rows involved, repeated keys, and their time bounds."""
    return duplicates_per_entity_from_counts(key_counts(df, spec), spec)


def duplicates_per_entity_from_counts(counts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """`duplicates_per_entity` from a key-count table (key columns and `rows`)."""
    return counts.filter(F.col("rows") > 1).groupBy(spec.entity).agg(
        F.sum("rows").alias("dup_rows"),
        F.count(F.lit(1)).alias("dup_keys"),
        F.min(spec.time).alias("first_time"),
        F.max(spec.time).alias("last_time"),
    )


def duplicate_summary(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: rows involved in repeated keys (a key seen 3 times adds 3), sorted
    entities, and the first and last time among them."""
    return duplicate_summary_from_counts(key_counts(df, spec), spec)


def duplicate_summary_from_counts(counts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """`duplicate_summary` from a key-count table (key columns and `rows`)."""
    per_entity = duplicates_per_entity_from_counts(counts, spec)
    return per_entity.agg(
        F.coalesce(F.sum("dup_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.array_sort(F.collect_list(spec.entity)).alias("zones"),
        F.min("first_time").alias("period_start"),
        F.max("last_time").alias("period_end"),
    )


def duplicates_per_entity_day(counts: DataFrame, day: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per `day` and entity with a repeated key: rows involved, repeated keys and time bounds,
    from a key-count table that carries the day of each key."""
    return counts.filter(F.col("rows") > 1).groupBy(day, spec.entity).agg(
        F.sum("rows").cast("bigint").alias("dup_rows"),
        F.count(F.lit(1)).alias("dup_keys"),
        F.min(spec.time).alias("first_time"),
        F.max(spec.time).alias("last_time"),
    )


def duplicate_summary_from_entity_days(per_day: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """`duplicate_summary` from `duplicates_per_entity_day` rows (one row per day and entity)."""
    per_entity = per_day.groupBy(spec.entity).agg(
        F.sum("dup_rows").alias("dup_rows"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    return per_entity.agg(
        F.coalesce(F.sum("dup_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.array_sort(F.collect_list(spec.entity)).alias("zones"),
        F.min("first_time").alias("period_start"),
        F.max("last_time").alias("period_end"),
    )


def assert_unique_key(df: DataFrame, columns: list[str]) -> None:
    """Raise if any combination of `columns` repeats (one small job)."""
    hit = df.groupBy(*columns).count().filter(F.col("count") > 1).limit(1).collect()
    if hit:
        raise ValueError(f"key {columns} repeats, for example {hit[0].asDict()}")


def duplicate_key_versions(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per repeated key: rows, distinct value versions, whether they conflict, the
    value range and how many landing files sent it.

    Few keys repeat, so a narrow count finds them first and only their rows
    are compared: counted per (key, version, file), which collapses exact
    copies map-side, then per key.  Grouping treats null as equal to null and
    NaN as equal to NaN, which is what "same version" means here.
    """
    version = [spec.value, spec.flag, spec.feature]
    repeated = join_on_key(df, repeated_keys(df.select(*spec.key), spec, "_key_rows"), spec.key)
    per_version_file = repeated.groupBy(*spec.key, *version, spec.source).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version_file.groupBy(*spec.key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_distinct(F.struct(*version)).alias("versions"),
        F.min(spec.value).alias("min_count"),
        F.max(spec.value).alias("max_count"),
        F.count_distinct(spec.source).alias("files"),
    )
    return per_key.select(
        *spec.key,
        "rows",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
        "min_count",
        "max_count",
        F.col("files").cast("bigint").alias("files"),
    )


def dedup_latest(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per key: the most recently landed version.

    Ties on landing time go to the greatest source file, then the greatest
    value, flag and feature (nulls lowest).  The pick is a `max` over a struct
    in that priority order.  Few keys repeat, so rows move to their key's
    partition as they are: aggregating before would sort the rows twice and
    move wider ones.
    """
    priority = [spec.ingested, spec.source, spec.value, spec.flag, spec.feature]
    others = [c for c in df.columns if c not in (*spec.key, *priority)]
    latest = df.repartition(*spec.key).groupBy(*spec.key).agg(F.max(F.struct(*priority, *others)).alias("_latest"))
    return latest.select(*[F.col(c) if c in spec.key else F.col(f"_latest.{c}").alias(c) for c in df.columns])
