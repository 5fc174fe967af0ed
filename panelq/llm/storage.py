"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`, and the package's code for executors."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelq.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    Later steps then read columns of finished files instead of repeating the work,
    also after an executor is lost. The folder lives as long as other checkpoint data.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name like `name` that `df` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def own_columns(df: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """The columns of `df`, whatever characters their names hold, but for those named in `without`."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in without]


def prepare_workers(spark: SparkSession) -> None:
    """Fit the Python workers of a session to long texts, and send them this package, so it need not be installed.

    Spark hands rows to Python in batches of 10,000 or 64 MB; the operators hold several forms of a batch at once, so
    they ask for 8 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    context = spark.sparkContext
    if any(name.startswith("panelq-code") for name in map(os.path.basename, context.listFiles)):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if not os.path.isdir(package):  # it runs from an archive that was sent before
        return
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="panelq-")), "panelq-code")
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
