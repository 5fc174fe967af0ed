"""Stretches of time in which two entities report identical values.

Comparing every entity with every other does not scale. Instead, each series is cut into blocks of equal length at
fixed times, and three blocks in a row are a window with a hash. A stretch of four blocks' length always holds a whole
window, so two series that agree there meet under its hash. Windows of one value only would bring all quiet series
together; a stretch that holds one also holds the point at which the value changes, so long runs of one value meet
under that point and both values. Only the pairs that met are compared bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import bucket_micros, epoch_micros, time_type
from panelq.session import cut_lineage, run_folder
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

SERIES = ["column_name", "phase", "entity"]
ROWS_PER_TASK = 250_000


def long_series(latest: DataFrame, spec: PanelSpec, th: Thresholds) -> DataFrame:
    """One row per column, entity and bucket with a usable value; `at` counts buckets, `phase` is a time's place in its bucket."""
    micros, width = epoch_micros(F.col(spec.time), time_type(latest, spec.time)), bucket_micros(th.bucket_minutes)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in (spec.value, spec.feature)])
    return latest.filter(F.col(spec.time).isNotNull()).select(
        F.col(spec.entity).alias("entity"), F.pmod(micros, F.lit(width)).alias("phase"),
        F.floor(micros / width).alias("at"), F.col(spec.time).alias("time"), F.inline(columns),
    ).filter("value is not null and not isnan(value)")


def signatures(series: DataFrame, block: int, parts: int | None = None) -> DataFrame:
    """What two series have in common if they agree for four blocks: column, phase, place and a hash.

    Expects one row per series and bucket. The series are dealt out to `parts` tasks, or as the session's settings say.
    """
    # Every series is brought together once; all that follows works on it there.
    series = series.select(*SERIES, "at", "value").repartition(*([parts] if parts else []), *SERIES)
    in_order = Window.partitionBy(*SERIES).orderBy("block")
    # The hash of a value and its time keeps 56 bits, so a block's sum fits a long.
    blocks = series.groupBy(*SERIES, F.floor(F.col("at") / block).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(F.xxhash64("value", "at"), 8)).alias("hash"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    ).filter(F.col("n") == block)
    hashes, lows, highs = ([F.col(c), F.lead(c, 1).over(in_order), F.lead(c, 2).over(in_order)] for c in ("hash", "low", "high"))
    windows = blocks.select(
        *SERIES, F.lit("window").alias("kind"), F.col("block").alias("place"), F.xxhash64(*hashes).alias("hash"),
        (F.greatest(*highs) > F.least(*lows)).alias("varied"), (F.lead("block", 2).over(in_order) == F.col("block") + 2).alias("whole"),
    ).filter("whole and varied").drop("whole", "varied")

    # A run of one value lasts until another value or a gap. Its last row knows the run's first one and what comes next.
    in_time = Window.partitionBy(*SERIES).orderBy("at")
    before = F.when(F.lag("at").over(in_time) == F.col("at") - 1, F.lag("value").over(in_time))
    after = F.when(F.lead("at").over(in_time) == F.col("at") + 1, F.lead("value").over(in_time))
    begins = F.when(F.col("before").isNull() | (F.col("before") != F.col("value")), F.struct("at", "before", "value"))
    runs = series.withColumns({"before": before, "after": after}).withColumn(
        "first", F.last(begins, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).filter(F.col("after").isNull() | (F.col("after") != F.col("value"))).filter(F.col("at") + 1 - F.col("first.at") >= 3 * block)
    sides = [
        F.when(one.isNotNull() & other.isNotNull(), F.struct(F.lit(kind).alias("kind"), place.alias("place"), F.xxhash64(one, other).alias("hash")))
        for kind, place, one, other in (
            ("run before", F.col("at") + 1, F.col("value"), F.col("after")),
            ("run after", F.col("first.at"), F.col("first.before"), F.col("first.value")),
        )
    ]
    return windows.unionByName(runs.select(*SERIES, F.inline(F.array_compact(F.array(*sides)))))


def similar_series(
    latest: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS, least: int = 96
) -> DataFrame:
    """One row per pair of entities, column and longest stretch of at least `least` buckets with equal values.

    The value and the lag are compared separately. Every bucket of a stretch follows the one before without a gap, both have
    a value there, and the stretch holds at least two different values. Expects one row per key.
    """
    series = cut_lineage(long_series(latest, spec, th))
    # Series pack so well that tasks of equal size in bytes would sort ever more rows at once.
    found = signatures(series, least // 4, 1 + series.count() // ROWS_PER_TASK)
    place = ["column_name", "phase", "kind", "place", "hash"]
    one, other = (found.select(*place, F.col("entity").alias(name)) for name in ("zone_a", "zone_b"))
    met = one.join(other, place).filter("zone_a < zone_b").select("column_name", "phase", "zone_a", "zone_b").distinct()
    # Read from a table of known size, few pairs are sent to the series instead of moving all series.
    path = run_folder(latest.sparkSession, "similar-pairs")
    met.write.parquet(path)
    pairs = latest.sparkSession.read.schema(met.schema).parquet(path)
    a = series.select("column_name", "phase", F.col("entity").alias("zone_a"), "at", "time", "value")
    b = series.select("column_name", "phase", F.col("entity").alias("zone_b"), "at", "value").join(
        pairs.select("column_name", "phase", "zone_b"), ["column_name", "phase", "zone_b"], "left_semi")
    equal = pairs.join(a, ["column_name", "phase", "zone_a"]).join(b, ["column_name", "phase", "zone_b", "at", "value"])
    pair = ["column_name", "phase", "zone_a", "zone_b"]
    stretch = F.col("at") - F.row_number().over(Window.partitionBy(*pair).orderBy("at"))
    return equal.withColumn("stretch", stretch).groupBy(*pair, "stretch").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("buckets"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    ).filter((F.col("buckets") >= least) & (F.col("low") < F.col("high"))).select(
        "column_name", "zone_a", "zone_b", "start_time", "end_time", "buckets"
    )
