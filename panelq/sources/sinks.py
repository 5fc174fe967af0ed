"""Writing tables and JSON documents.

Tables are written as Parquet folders with `overwrite`.  A write whose target
is also one of the frame's own input files is refused: Spark reads lazily, so
overwriting a source while reading it would destroy the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def source_folders(df: DataFrame) -> list[str]:
    """Qualified paths of the file tables that `df` reads, as they were given to the reader."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and "HadoopFsRelation" in leaf.relation().getClass().getName():
            roots = leaf.relation().location().rootPaths()
            found += [qualified(df.sparkSession, roots.apply(k).toString()) for k in range(roots.size())]
    return found


def qualified(spark: SparkSession, path: str) -> str:
    """`path` with its file system's scheme and in absolute form."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.makeQualified(hadoop_path).toString().rstrip("/")


def refuse_self_overwrite(df: DataFrame, target: str) -> None:
    """Fail if `target` is, holds or lies in a table that `df` reads."""
    goal = qualified(df.sparkSession, target)
    for source in source_folders(df):
        if f"{source}/".startswith(f"{goal}/") or f"{goal}/".startswith(f"{source}/"):
            raise ValueError(f"refusing to overwrite {target}: it is an input of the frame being written")


def write_table(
    df: DataFrame,
    path: str,
    *,
    dry_run: bool = False,
    partition_by: list[str] | None = None,
) -> str | None:
    """Overwrite a Parquet table at `path`; a dry run writes nothing."""
    refuse_self_overwrite(df, path)
    if dry_run:
        return None
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def json_text(value: Column) -> Column:
    """JSON text of a struct or array, keeping null fields."""
    return F.to_json(value, _JSON_OPTIONS)


def write_json_document(doc: DataFrame, path: str, *, dry_run: bool = False) -> str | None:
    """Write a one-row frame with one string column holding a JSON document.

    The document is a single small row (a report or manifest), so it is
    written as one text file.
    """
    if dry_run:
        return None
    doc.coalesce(1).write.mode("overwrite").text(path)
    return path
