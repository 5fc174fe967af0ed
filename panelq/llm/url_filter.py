"""URL filtering by rules and by a tree of path templates per host.

Rules decide the urls they fit. For the others, the paths of each host are folded into templates: level by
level, a segment that holds only a small share of the pages below its parent is variable and becomes a
wildcard, and sibling segments are merged where a test cannot tell the shares of blocked pages among their
rule-labelled ones apart. The urls that rules decided label the templates; a template is blocked if enough of
its labelled pages were, after smoothing.

A rule says nothing of the siblings of the segment it ends in. Where that segment is variable, its pages get a wildcard
of their own, so that they do not speak for sections that no rule knows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelq.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SMOOTHING = 4.0
PRIOR = 0.1
CRITICAL = 3.84  # chi-squared with one degree of freedom, at a level of 5 %


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in lower case; empty without `://` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (`host/path`) that fits the host or a parent domain and begins the path; else null."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = found.when(fits, F.lit(rule))
    return found


def path_templates(pages: DataFrame, share: float = 0.05, depth: int = 12) -> DataFrame:
    """Add `template` to a table with host, path, `blocked` (1, 0 or null where no label is known) and `rule_depth`, the
    number of segments that the rule behind the label names.

    A segment stays literal if it leads to at least `share` of its parent's pages and to more than one. Literal
    siblings with labels are ordered by their share of blocked ones, and neighbours that do not differ significantly
    are merged. From segment `depth` on, the rest of a path counts as one segment, so that endless paths take no more
    levels. Each level is an aggregate over all pages and a join with its few literal segments.
    """
    names = F.expr("filter(split(path, '/'), x -> x <> '')")
    rest = F.array_join(F.slice(names, depth, F.greatest(F.size(names), F.lit(1))), "/")
    segments = F.concat(F.slice(names, 1, depth - 1), F.when(F.size(names) >= depth, F.array(rest)).otherwise(F.array()))
    last_named = F.least("rule_depth", F.lit(depth))
    rows = pages.withColumn("template", F.lit("")).withColumn("segments", segments)
    deepest = stored(rows, "templates")
    verdict = F.when(F.col("blocked") == 1, ":block").otherwise(":allow")
    levels = deepest.agg(F.max(F.size("segments"))).first()[0] or 0
    rate = F.col("blocks") / F.col("labels")
    siblings = Window.partitionBy("host", "template", F.col("labels") > 0).orderBy(F.try_divide("blocks", "labels"), "segment")
    labels_before, blocks_before = F.lag("labels").over(siblings), F.lag("blocks").over(siblings)
    both = (F.col("blocks") + blocks_before) / (F.col("labels") + labels_before)
    apart = F.pow(rate - blocks_before / labels_before, 2) > CRITICAL * both * (1 - both) * (1 / F.col("labels") + 1 / labels_before)
    rows = deepest
    for level in range(levels):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        children = rows.filter("segment is not null").groupBy("host", "template", "segment").agg(
            F.count("*").alias("pages"), F.count("blocked").alias("labels"), F.sum("blocked").alias("blocks")
        )
        totals = children.groupBy("host", "template").agg(F.sum("pages").alias("total"))
        literal = children.join(totals, ["host", "template"]).filter((F.col("pages") > 1) & (F.col("pages") >= share * F.col("total")))
        # Segments without labels are never merged.
        literal = literal.withColumn("apart", F.when(F.col("labels") > 0, F.coalesce(apart, F.lit(False))).otherwise(True).cast("int"))
        alike = F.struct(F.col("labels") > 0, F.sum("apart").over(siblings))
        literal = literal.withColumn("alike", alike)
        # At most 1 / share segments of a parent are literal, which bounds each list.
        merged = literal.groupBy("host", "template", "alike").agg(F.array_sort(F.collect_list("segment")).alias("names"))
        names = merged.select("host", "template", F.explode("names").alias("segment"), F.array_join("names", "|").alias("name"))
        variable = F.concat(F.lit("*"), F.when(last_named == level + 1, verdict).otherwise(""))
        step = F.when(F.col("segment").isNotNull(), F.concat(F.lit("/"), F.coalesce("name", variable))).otherwise("")
        rows = stored(
            rows.join(names, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("name", "segment"),
            "templates",
        )
    return rows.drop("segments")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", least: float = 0.5
) -> DataFrame:
    """Verdict for every url: id, host, path, rule (or null), verdict (`allow` or `block`), template, block_rate.

    `rules` maps `host/path` to a verdict. Where no rule fits, a template is blocked from a smoothed share of
    `least` blocked pages on; templates without labels are allowed. Null urls and urls without `://` have an
    empty host and path. Repeated rows come back repeated.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), list(rules)))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    named = F.size(F.expr("filter(split(rule, '/'), x -> x <> '')")) - 1
    rows = path_templates(rows.withColumn("blocked", F.col("rule").isin(blocking).cast("int")).withColumn("rule_depth", named))
    rates = rows.groupBy("host", "template").agg(
        ((F.coalesce(F.sum("blocked"), F.lit(0)) + SMOOTHING * PRIOR) / (F.count("blocked") + SMOOTHING)).alias("block_rate")
    )
    blocked = F.coalesce(F.col("blocked") == 1, F.col("block_rate") >= least)
    return rows.join(rates, ["host", "template"]).select(
        F.col("id").alias(id_column), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
        "template", "block_rate",
    )
