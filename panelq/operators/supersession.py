"""Which landing files replace rows of which others, directly or through further files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelq.session import cut_lineage
from panelq.spec import DEFAULT_SPEC, PanelSpec


def direct_replacements(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Pairs of different files, the second of which sent the version of some key that follows the first's.

    Versions follow each other as `dedup_latest` ranks them, by landing time and then by file, so rows of a key that one file
    sent at one moment count once. Rows without a time are left out.
    """
    sent = df.filter(F.col(spec.time).isNotNull()).select(*spec.key, spec.ingested, spec.source)
    # Rows meet by key once, for both the removal of copies and the order of versions.
    sent = sent.repartition(*spec.key).distinct()
    in_order = Window.partitionBy(*spec.key).orderBy(spec.ingested, spec.source)
    pairs = sent.select(F.col(spec.source).alias("old"), F.lead(spec.source).over(in_order).alias("new"))
    return pairs.filter("old <> new").distinct()


def chains(links: DataFrame) -> DataFrame:
    """All ordered pairs of different ends that a chain of links (old, new) leads between, with the least number of links.

    Each round follows one more link from the pairs found last, so there are as many rounds as the longest of the
    shortest chains has links. Every round is stored, and pairs never pass through the driver.
    """
    links = cut_lineage(links)
    found = latest = links.withColumn("hops", F.lit(1))
    while not latest.isEmpty():
        step = links.select(F.col("old").alias("new"), F.col("new").alias("next"))
        further = latest.join(step, "new").filter("old <> next").select(
            "old", F.col("next").alias("new"), (F.col("hops") + 1).alias("hops")
        ).distinct()
        latest = cut_lineage(further.join(found, ["old", "new"], "left_anti"))
        found = found.unionByName(latest)
    return found


def file_supersession(df: DataFrame, shared_entities: tuple[int, ...] = (), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """old_file, new_file and hops for each file that others replace; two files may replace each other.

    Entities for which every file sends rows of its own are named in `shared_entities` and left out.
    """
    own = df.filter(~F.col(spec.entity).isin(*shared_entities)) if shared_entities else df
    files = direct_replacements(own, spec)
    # Names are long, so chains are followed by number.
    names = cut_lineage(files.select(F.explode(F.array("old", "new")).alias("name")).distinct().withColumn(
        "number", F.monotonically_increasing_id()
    ))
    old, new = (names.select(F.col("name").alias(side), F.col("number").alias(f"{side}_number")) for side in ("old", "new"))
    numbered = files.join(old, "old").join(new, "new").select(F.col("old_number").alias("old"), F.col("new_number").alias("new"))
    old, new = (names.select(F.col("name").alias(f"{side}_file"), F.col("number").alias(side)) for side in ("old", "new"))
    return chains(numbered).join(old, "old").join(new, "new").select("old_file", "new_file", "hops")
