"""Quality figures per day, per landing file and per zone, and row quarantine.

Figures that need no key (rows, bad values, missing lags, flag rates) are
aggregated straight to the day or zone, which collapses map-side.  Rows of
repeated keys come from a count per key over the two key columns only, so
the one shuffle that grows with the number of keys stays narrow; its
per-day or per-zone sums are joined to the small figure tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL, NEW, floor_seconds, is_missing, time_type
from panelq.functions.frames import join_on_key
from panelq.operators.correlation import co_moment_aggs, correlation_from_moments
from panelq.operators.duplicates import repeated_keys
from panelq.operators.selection import period_column, violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def row_quality(df: DataFrame, group: list, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per `group`: rows, bad values, missing lags, flag sum and non-null flag count.

    These figures need no key, so partial aggregation collapses each group
    map-side before a small shuffle, however hot the group is.
    """
    flag = F.col(spec.flag)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(violation_condition(spec, th), F.lit(1))).alias("bad_rows"),
        F.count(F.when(is_missing(df, spec.feature), F.lit(1))).alias("missing_lag"),
        F.sum(flag).alias("flag_sum"),
        F.count(flag).alias("flag_n"),
    )


def _flag_rate(s: str = "flag_sum", n: str = "flag_n"):
    return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))


def _repeated(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Repeated keys with their row count: a count per key over the two key columns only."""
    return repeated_keys(df.select(*spec.key), spec, "_key_rows")


def daily_quality_trend(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per calendar day with rows: rows, zones, rows of repeated keys, bad values,
    missing lags, flag rate and whether every flag was set."""
    dated = df.filter(F.col(spec.time).isNotNull()).withColumn("day", F.to_date(F.col(spec.time)))
    figures = row_quality(dated, ["day"], spec, th)
    zones = dated.select("day", spec.entity).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("zones"))
    dups = (
        _repeated(dated, spec)
        .groupBy(F.to_date(F.col(spec.time)).alias("day"))
        .agg(F.sum("_key_rows").alias("dup_rows"))
    )
    out = figures.join(zones, "day").join(dups, "day", "left")
    rate = _flag_rate()
    return out.select(
        "day",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("zones").cast("bigint").alias("zones"),
        F.coalesce(F.col("dup_rows"), F.lit(0)).cast("bigint").alias("dup_rows"),
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.col("missing_lag").cast("bigint").alias("missing_lag"),
        rate.alias("flag_rate"),
        F.coalesce(rate == 1.0, F.lit(False)).alias("stuck"),
    )


def feed_quality(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per landing file: rows, zones, time span, rows of repeated keys, bad values
    and the greatest landing delay after the bucket start, in whole seconds.

    The plain figures are one aggregate per file.  Rows of repeated keys come from
    joining the key columns to the keys that repeat; adaptive execution splits hot keys.
    """
    dtype = time_type(df, spec.time)
    delay = floor_seconds(F.timestamp_diff("MICROSECOND", F.col(spec.time).cast(dtype), F.col(spec.ingested)))
    figures = df.groupBy(spec.source).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(spec.entity).alias("zones"),
        F.min(spec.time).alias("first_time"),
        F.max(spec.time).alias("last_time"),
        F.count(F.when(violation_condition(spec, th), F.lit(1))).alias("bad_rows"),
        F.max(F.when(F.col(spec.time).isNotNull(), delay)).alias("max_delay_s"),
    )
    repeated = join_on_key(
        df.select(*spec.key, spec.source), repeated_keys(df.select(*spec.key), spec, "_key_rows"), spec.key
    ).groupBy(spec.source).agg(F.count(F.lit(1)).alias("_dup_rows"))
    return join_on_key(figures, repeated, [spec.source], "left").select(
        spec.source, "rows", "zones", "first_time", "last_time", F.coalesce("_dup_rows", F.lit(0)).alias("dup_rows"),
        "bad_rows", "max_delay_s",
    )


def zone_quality_scorecard(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per zone: rows, rows of repeated keys, bad values, missing lags, flag rate,
    correlation in each period and whether it broke.

    The figures and both periods' co-moments come from one aggregate per zone
    (a pair counts for a period only when complete and in that period), so the
    panel is read once for them and once more, over the key columns, for
    repeated keys.
    """
    flag, f = F.col(spec.flag), F.col(spec.feature)
    period = period_column(df, spec, th)
    complete = F.col(spec.value).isNotNull() & f.isNotNull() & ~F.isnan(f)
    moments = []
    for name, suffix in ((HISTORICAL, "_h"), (NEW, "_n")):
        inside = complete & (period == F.lit(name))
        moments += co_moment_aggs(
            F.when(inside, F.col(spec.value).cast("double")), F.when(inside, f.cast("double")), suffix
        )
    figures = df.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(violation_condition(spec, th), F.lit(1))).alias("bad_rows"),
        F.count(F.when(is_missing(df, spec.feature), F.lit(1))).alias("missing_lag"),
        F.sum(flag).alias("flag_sum"),
        F.count(flag).alias("flag_n"),
        *moments,
    )
    dups = _repeated(df, spec).groupBy(spec.entity).agg(F.sum("_key_rows").alias("dup_rows"))
    out = figures.join(dups, spec.entity, "left")
    hist, new = correlation_from_moments("_h"), correlation_from_moments("_n")
    broken = (new < F.lit(th.corr_floor)) & ((hist - new) >= F.lit(th.min_corr_drop))
    return out.select(
        spec.entity,
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("dup_rows"), F.lit(0)).cast("bigint").alias("dup_rows"),
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.col("missing_lag").cast("bigint").alias("missing_lag"),
        _flag_rate().alias("flag_rate"),
        hist.alias("corr_hist"),
        new.alias("corr_new"),
        F.coalesce(broken, F.lit(False)).alias("broken"),
    )


REASON_CODES = ("duplicate_key", "null_count", "null_flag", "null_time", "out_of_range")


def quarantine_bad_rows(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Every row with the row-level rules it breaks (codes ascending) and whether it is accepted.

    Repeated keys are found with a count per key and joined back with a left
    join, whose hot keys adaptive execution splits.
    """
    dups = repeated_keys(df.select(*spec.key), spec, "_key_rows").withColumn("_dup", F.lit(True))
    marked = join_on_key(df, dups, spec.key, "left")
    checks = {
        "duplicate_key": F.coalesce(F.col("_dup"), F.lit(False)),
        "null_count": F.col(spec.value).isNull(),
        "null_flag": F.col(spec.flag).isNull(),
        "null_time": F.col(spec.time).isNull(),
        "out_of_range": violation_condition(spec, th),
    }
    codes = F.filter(
        F.array(*[F.when(checks[c], F.lit(c)) for c in REASON_CODES]), lambda x: x.isNotNull()
    )
    return marked.select(*df.columns, codes.alias("reasons")).withColumn("accepted", F.size("reasons") == 0)
