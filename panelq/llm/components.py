"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.llm.storage import stored


def components(points: DataFrame, links: DataFrame) -> DataFrame:
    """Label every point with the smallest `first` value in its component.

    `points` has columns point and first, one row per point; `links` has src and dst. Returns point and label.

    Links are rewired in alternating steps until every component is a star: each point passes its smallest
    neighbour on to its larger ones, then to its smaller ones. The number of steps grows with the logarithm of
    the component size. Every step is an aggregate and a join whose result is stored, so hot points are combined
    before they are shuffled, and a lost executor costs only the running step.
    """
    # Larger end first; a link of a point to itself carries nothing.
    edges = stored(
        links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter("src <> dst").distinct(),
        "links",
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = edges.union(edges.select("dst", "src")).toDF("src", "dst")
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
        large = both.filter("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.filter("src <> dst").distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        joined = large.join(low, "src")
        small = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            low.select("src", F.col("low").alias("dst"))
        )
        edges = stored(small.filter("src <> dst").distinct(), "links")
    # Every link now leads from a point to the centre of its component.
    rooted = points.join(edges, points["point"] == edges["src"], "left").select(
        "point", "first", F.coalesce("dst", "point").alias("root")
    )
    labels = rooted.groupBy("root").agg(F.min("first").alias("label"))
    return rooted.join(labels, "root").select("point", "label")
