"""Alerts for entities that have sent no row for a while, kept current over landing files.

The clock is the greatest landing time seen so far, so results do not depend on when the job runs. Per batch, an
entity's rows are reduced to the first and last landing within stretches as long as the limit; a silence can only lie
between stretches, so even an entity with most of the rows leaves few. The last landing of every entity is kept in one of
two folders, by turns: a batch reads what the one before wrote, also when it is repeated after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelq.functions.columns import epoch_micros, time_literal
from panelq.spec import DEFAULT_SPEC, PanelSpec
from panelq.streaming.jobs import PART, _evaluated_once, _start, read_landing
from panelq.streaming.tables import overwrite_table, path_exists, replace_partitions


def silences(
    batch: DataFrame, last_seen: DataFrame | None, limit: dt.timedelta, spec: PanelSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Silences that a batch begins or ends, and the last landing of every entity after it.

    `last_seen` is that table after the batch before. A silence that no row has ended yet has a null `resumed_at` and is
    given once, by the batch whose rows show that the limit has passed.
    """
    landed = F.col(spec.ingested)
    stretch = F.floor(epoch_micros(landed, batch.schema[spec.ingested].dataType) / int(limit.total_seconds() * 1_000_000))
    seen = batch.groupBy(spec.entity, stretch.alias("stretch")).agg(F.min(landed).alias("first"), F.max(landed).alias("last"))
    seen = seen.select(spec.entity, "first", "last", F.lit(False).alias("before"))
    if last_seen is not None:
        seen = seen.unionByName(last_seen.select(spec.entity, F.col("last").alias("first"), "last", F.lit(True).alias("before")))
    now, earlier = seen.agg(F.max("last"), F.max(F.when(F.col("before"), F.col("last")))).first()
    clock = lambda moment: F.lit(None) if moment is None else time_literal(moment, batch.schema[spec.ingested].dataType)
    entity = Window.partitionBy(spec.entity)
    known = F.max(F.when(F.col("before"), F.col("last"))).over(entity)
    # Rows that land in a later batch than a newer row of their entity tell nothing new.
    ahead = seen.withColumn("known", known).filter("known is null or last >= known").withColumn(
        "first", F.greatest("first", "known")
    )
    following = F.lead("first").over(entity.orderBy("last", F.desc("before")))
    alert = F.col("last") + F.lit(limit)
    over = F.col("next").isNotNull() & (F.col("next") > alert)
    begun = F.col("next").isNull() & (alert < clock(now)) & (~F.col("before") | (alert >= clock(earlier)))
    found = ahead.withColumn("next", following).filter(over | begun).select(
        spec.entity, F.col("last").alias("silent_since"), alert.alias("alert_at"), F.col("next").alias("resumed_at")
    )
    return found, seen.groupBy(spec.entity).agg(F.max("last").alias("last"))


def stream_silent_zones(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    limit: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """One row per silence: an entity sent no row for longer than `limit` after `silent_since`.

    The row is there as soon as landing times pass `alert_at`, while the entity is still silent, and gets its
    `resumed_at` when the entity sends again. Files have to land in the order of their rows' landing times; how they are
    dealt into batches, and stops in between, change nothing.
    """
    target = f"{work_dir}/silences"

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{work_dir}/last_seen/{(batch_id + turn) % 2}" for turn in (1, 0))
        last_seen = spark.read.parquet(before) if batch_id and path_exists(spark, before) else None
        found, seen = silences(batch, last_seen, limit, spec)
        replace_partitions(
            found.withColumn(PART, F.to_date("silent_since")), target, PART, batch_id, f"{work_dir}/staging",
            lambda rows: rows.groupBy(spec.entity, "silent_since", "alert_at", PART).agg(F.max("resumed_at").alias("resumed_at")),
        )
        overwrite_table(seen, after)

    stream = read_landing(spark, landing_dir, schema, max_files_per_trigger).select(spec.entity, spec.ingested)
    writer = stream.writeStream.foreachBatch(_evaluated_once(merge)).option("checkpointLocation", f"{work_dir}/checkpoint")
    _start(writer, trigger)
    columns = [spec.entity, "silent_since", "alert_at", "resumed_at"]
    if not path_exists(spark, target):
        landed = schema[spec.ingested].dataType.simpleString()
        entity = schema[spec.entity].dataType.simpleString()
        return spark.createDataFrame([], f"{spec.entity} {entity}, silent_since {landed}, alert_at {landed}, resumed_at {landed}")
    return spark.read.parquet(target).select(*columns)
