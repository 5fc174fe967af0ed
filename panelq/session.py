"""Session settings and lineage cuts.

`build_session` gives the settings the jobs are designed for: adaptive
execution (runtime coalescing, skew-join splitting, broadcast of sides that
turn out small), zoneless timestamps compared in UTC, and no web UI.  On a
cluster the checkpoint folder must be shared storage; it is read from
`spark.checkpoint.dir` and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keyed streaming state (latest row per key, repeated keys) grows with the
    # number of keys; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "panelq", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A local-mode session runs on one machine, so its own scratch folder is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="panelq-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder and continue from the saved copy.

    Used where a frame is read by several actions that must see identical rows
    (row identities, ranks) and where a long plan would otherwise be recomputed.
    Survives executor loss, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/panelq-runs/{job}-{uuid.uuid4().hex[:12]}"
