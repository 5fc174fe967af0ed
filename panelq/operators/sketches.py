"""Daily summaries of a panel's values that are stored once and merged for any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelq.spec import DEFAULT_SPEC, PanelSpec

SIZE = 1600  # a quantile's rank is off by 0.3 % of the values, with a confidence of 99 %


def daily_sketches(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, size: int = SIZE) -> DataFrame:
    """One quantile sketch of whole-number values per entity and date; rows without a time or value don't count."""
    known = df.filter(F.col(spec.time).isNotNull() & F.col(spec.value).isNotNull())
    return known.groupBy(spec.entity, F.to_date(spec.time).alias("day")).agg(
        F.kll_sketch_agg_bigint(F.col(spec.value).cast("bigint"), size).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One sketch per group, for instance per entity or for the whole table, made of stored ones."""
    return sketches.groupBy(*groups).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))


def trailing_quantiles(
    sketches: DataFrame, quantiles: dict[str, float], days: int = 28, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per entity and date with a sketch: n and the named quantiles of the values of the `days` dates that end with it.

    Dates without a sketch add nothing. Only as many sketches as a period has dates meet in one row.
    """
    period = Window.partitionBy(spec.entity).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    held = sketches.select(spec.entity, "day", F.collect_list("sketch").over(period).alias("held"))
    merged = F.aggregate(F.slice("held", 2, days), F.get("held", F.lit(0)), F.kll_sketch_merge_bigint)
    whole = held.select(spec.entity, "day", merged.alias("sketch"))
    figures = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()]
    return whole.select(spec.entity, "day", F.kll_sketch_get_n_bigint("sketch").alias("n"), *figures)
