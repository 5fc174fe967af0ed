"""Result tables kept current by streaming queries.

Plain Parquet has no row-level MERGE, so a keyed table is partitioned by a
bounded column (the calendar day of the bucket) and each micro-batch
replaces only the partitions it touches:

1. copy the touched partitions of the table (partition pruning) to a folder
   named after the batch id; partitions that are new need no copy,
2. combine the copied rows with the batch rows, keeping one row per key by a
   deterministic rule, so applying a batch twice gives the same table,
3. overwrite the touched partitions with the result (dynamic partition
   overwrite),
4. remove the copy, its success marker first.

A batch that is re-run after a failure starts from its complete copy, so a
crash between the partition deletes and moves of step 3 loses nothing.
Such a folder stays; a run removes only those it made itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def partition_values(df: DataFrame, part_col: str) -> list:
    """The partition values present in `df` (one per day: a list bounded by the time span)."""
    return [r[0] for r in df.select(part_col).distinct().collect()]


def touched_partitions(df: DataFrame, part_col: str, values: list | None = None) -> Column:
    """Filter for the partitions present in `df`."""
    values = partition_values(df, part_col) if values is None else values
    known = [v for v in values if v is not None]
    cond = F.col(part_col).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(part_col).isNull()
    return cond


def replace_partitions(
    updates: DataFrame,
    target: str,
    part_col: str,
    batch_id: int,
    staging_root: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge `updates` into the Parquet table at `target` (partitioned by `part_col`).

    `combine` receives the touched partitions' old rows united with the
    updates and returns the rows to keep, with the same columns; it must be
    idempotent.
    """
    spark = updates.sparkSession
    stage = f"{staging_root.rstrip('/')}/batch={batch_id}"
    own, copied = not path_exists(spark, stage), path_exists(spark, f"{stage}/_SUCCESS")
    rows = updates
    if not copied and path_exists(spark, target):
        values = partition_values(updates, part_col)
        if not values:
            return
        # The schema is given because a stop in a first overwrite may have left a table without files.
        old = spark.read.schema(updates.schema).parquet(target).filter(touched_partitions(updates, part_col, values))
        old.write.mode("overwrite").parquet(stage)
        copied = True
    if copied:
        rows = spark.read.schema(updates.schema).parquet(stage).unionByName(updates)
    elif updates.isEmpty():
        return
    (
        combine(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(target)
    )
    if own and copied:
        # Without its marker first: what a stop leaves of the folder must not be taken for a complete one.
        delete(spark, f"{stage}/_SUCCESS")
        delete(spark, stage)


def overwrite_table(df: DataFrame, target: str) -> None:
    """Replace a small summary table whole (idempotent)."""
    df.write.mode("overwrite").parquet(target)
