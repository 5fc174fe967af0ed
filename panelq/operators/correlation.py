"""Per-zone Pearson correlation between the value and its week-ago feature.

Both periods come out of one `groupBy(entity, period)` with the co-moment
aggregates `regr_sxy`, `regr_sxx` and `regr_syy`.  They merge partial
results per partition, so a zone with a third of all rows is summed in
parallel; the ratio is taken with `try_divide`, which gives null (not an
error) for a constant series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL, NEW
from panelq.functions.quantiles import exact_quantiles
from panelq.functions.ranking import global_rank
from panelq.operators.selection import complete_feature_rows, period_column
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def entity_correlation(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per entity and period with at least one complete pair: pairs and corr.

    corr is null with fewer than two pairs or when either side is constant.
    """
    pairs = complete_feature_rows(df, spec).select(
        spec.entity,
        period_column(df, spec, th).alias("period"),
        F.col(spec.value).cast("double").alias("_y"),
        F.col(spec.feature).cast("double").alias("_x"),
    ).filter(F.col("period").isNotNull())
    agg = pairs.groupBy(spec.entity, "period").agg(*co_moment_aggs("_y", "_x"))
    corr = correlation_from_moments()
    return agg.select(spec.entity, "period", "pairs", corr.alias("corr"))


def co_moment_aggs(y, x, suffix: str = "") -> list:
    """Mergeable aggregates of complete (y, x) pairs (columns or names; a pair with a null
    side is skipped): count, co-moments and whether each side varies."""
    y, x = F.col(y) if isinstance(y, str) else y, F.col(x) if isinstance(x, str) else x
    return [
        F.count(y).alias(f"pairs{suffix}"),
        F.regr_sxy(y, x).alias(f"_sxy{suffix}"),
        F.regr_sxx(y, x).alias(f"_sxx{suffix}"),
        F.regr_syy(y, x).alias(f"_syy{suffix}"),
        (F.min(x) < F.max(x)).alias(f"_x_varies{suffix}"),
        (F.min(y) < F.max(y)).alias(f"_y_varies{suffix}"),
    ]


def correlation_from_moments(suffix: str = ""):
    """Pearson correlation from `co_moment_aggs`; null with fewer than two pairs or a constant side."""
    return F.when(
        (F.col(f"pairs{suffix}") >= 2) & F.col(f"_x_varies{suffix}") & F.col(f"_y_varies{suffix}"),
        F.try_divide(F.col(f"_sxy{suffix}"), F.sqrt(F.col(f"_sxx{suffix}") * F.col(f"_syy{suffix}"))),
    )


def median_correlation(corrs: DataFrame) -> DataFrame:
    """Per period with any non-null corr: zone count and exact median (mean of the two middle
    values), computed without gathering a period's zones into one task."""
    medians = exact_quantiles(corrs.filter(F.col("corr").isNotNull()), ["period"], "corr", [0.5], ["median"])
    return medians.select("period", F.col("n").alias("zones"), "median")


def correlation_pivot(corrs: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per entity: historical and new corr side by side (null where absent)."""
    return corrs.groupBy(spec.entity).agg(
        F.max(F.when(F.col("period") == HISTORICAL, F.col("corr"))).alias("historical"),
        F.max(F.when(F.col("period") == NEW, F.col("corr"))).alias("new"),
    )


def correlation_shift(corrs: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Entities with a corr in both periods: historical, new, drop and whether they broke."""
    both = correlation_pivot(corrs, spec).filter(F.col("historical").isNotNull() & F.col("new").isNotNull())
    drop = F.col("historical") - F.col("new")
    return both.select(
        spec.entity,
        "historical",
        "new",
        drop.alias("drop"),
        ((F.col("new") < F.lit(th.corr_floor)) & (drop >= F.lit(th.min_corr_drop))).alias("broken"),
    )


def low_correlation_entities(
    corrs: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Entities whose historical corr is below the weak floor, ranked lowest first."""
    weak = corrs.filter(
        (F.col("period") == HISTORICAL) & F.col("corr").isNotNull() & (F.col("corr") < F.lit(th.weak_hist_corr))
    ).select(spec.entity, "corr")
    return global_rank(weak, [F.col("corr").asc(), F.col(spec.entity).asc()]).select("rank", spec.entity, "corr")


def correlation_extremes(corrs: DataFrame, bottom: int = 10, top: int = 5, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The least and most correlated entities in history (top-k, so each end is a bounded sort)."""
    from pyspark.sql import Window

    hist = corrs.filter((F.col("period") == HISTORICAL) & F.col("corr").isNotNull()).select(spec.entity, "corr")
    low_order = [F.col("corr").asc(), F.col(spec.entity).asc()]
    high_order = [F.col("corr").desc(), F.col(spec.entity).asc()]
    low = hist.orderBy(*low_order).limit(bottom).select(
        F.lit("bottom").alias("end"), F.row_number().over(Window.orderBy(*low_order)).cast("int").alias("rank"), spec.entity, "corr"
    )
    high = hist.orderBy(*high_order).limit(top).select(
        F.lit("top").alias("end"), F.row_number().over(Window.orderBy(*high_order)).cast("int").alias("rank"), spec.entity, "corr"
    )
    return low.unionByName(high)


def drift_threshold_sweep(
    shift: DataFrame, floors: list[float], min_drops: list[float]
) -> DataFrame:
    """Zones the drift rule would flag for each (floor, min_drop) pair.

    All pairs are counted in one pass over the shift table with conditional
    counts, then unpivoted, so no grid is joined against the zones.
    """
    cells = [(f, d) for f in floors for d in min_drops]
    counts = [
        F.count(F.when((F.col("new") < F.lit(f)) & ((F.col("historical") - F.col("new")) >= F.lit(d)), F.lit(1))).alias(
            f"_c{i}"
        )
        for i, (f, d) in enumerate(cells)
    ]
    wide = shift.agg(F.count(F.lit(1)).alias("compared"), *counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).cast("double").alias("floor"),
                F.lit(d).cast("double").alias("min_drop"),
                F.col(f"_c{i}").alias("broken"),
            )
            for i, (f, d) in enumerate(cells)
        ]
    )
    return wide.select("compared", F.inline(rows)).select("floor", "min_drop", "compared", "broken")
