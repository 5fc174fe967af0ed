"""The five checks from two narrow passes over the panel.

Each check needs a different grouping of the rows: repeated keys group by
(zone, bucket), bad values by value, the stuck flag by day, the drift check
by (zone, period).  The three coarse groupings come from one `groupingSets`
aggregate (one scan, one small shuffle: partial aggregation collapses them
map-side, a hot zone or day included).  Repeated keys come from a separate
count per key over the two key columns, so the one shuffle that grows with
the number of keys carries nothing but a count.  Only repeated keys are
kept.  Both summaries are written to the checkpoint folder once and the
checks read them.

If the summary cannot be computed (for example a required column is
missing), `run_checks_in_one_scan` falls back to running the checks one by
one, so a broken check still fails alone.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.operators.correlation import co_moment_aggs, correlation_from_moments
from panelq.operators.duplicates import duplicate_summary_from_counts, repeated_keys
from panelq.operators.selection import period_column, violation_condition
from panelq.plans import checks
from panelq.session import cut_lineage
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


@dataclass(frozen=True)
class Summaries:
    """The small tables the five checks are computed from."""

    keys: DataFrame  # repeated keys: key columns and `rows` (> 1)
    values: DataFrame  # violating values and their count `n`
    daily: DataFrame  # day, rows, flag_sum, flag_n, flagged
    corrs: DataFrame  # entity, period, pairs, corr


def panel_summaries(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS,
    known: Summaries | None = None, changed: Collection[str] = (),
) -> Summaries:
    """The summaries of `df`.

    With `known`, the summaries of a panel with the same rows except for the values of the columns `changed`, only
    those that read a changed column are computed anew.
    """
    reads = {
        "keys": spec.key,
        "values": [spec.value],
        "daily": [spec.time, spec.flag],
        "corrs": [spec.entity, spec.time, spec.value, spec.feature],
    }
    stale = {name for name, columns in reads.items() if known is None or set(columns) & set(changed)}
    if not stale:
        return known
    f = F.col(spec.feature)
    period = period_column(df, spec, th)
    complete = F.col(spec.value).isNotNull() & f.isNotNull() & ~F.isnan(f) & period.isNotNull()
    base = df.select(
        spec.entity,
        spec.flag,
        F.when(violation_condition(spec, th), F.col(spec.value)).alias("_bad"),
        F.to_date(F.col(spec.time)).alias("_day"),
        F.when(complete, period).alias("_period"),
        F.when(complete, F.col(spec.value).cast("double")).alias("_y"),
        F.when(complete, f.cast("double")).alias("_x"),
    )
    cols = [spec.entity, "_bad", "_day", "_period"]
    sets = {"values": ["_bad"], "daily": ["_day"], "corrs": [spec.entity, "_period"]}

    def gid(members: Sequence[str]) -> int:
        # grouping_id(): one bit per grouping column, set when the column is not in the set.
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in members)

    ids = {name: gid(members) for name, members in sets.items()}
    flag = F.col(spec.flag)
    coarse = base.groupingSets([members for name, members in sets.items() if name in stale], *cols).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag).alias("flag_sum"),
        F.count(flag).alias("flag_n"),
        F.count(F.when(flag == 1, F.lit(1))).alias("flagged"),
        *co_moment_aggs("_y", "_x"),
    )
    in_set = {name: F.col("_set") == F.lit(i) for name, i in ids.items()}
    kept = coarse.filter(
        (in_set["values"] & F.col("_bad").isNotNull())
        | in_set["daily"]
        | (in_set["corrs"] & F.col("_period").isNotNull() & (F.col("pairs") > 0))
    ).select("_set", *cols, "rows", "flag_sum", "flag_n", "flagged", "pairs", correlation_from_moments().alias("corr"))
    stored = cut_lineage(kept)
    new = {
        # A separate, narrow aggregate, so the key-level shuffle carries only a count.
        "keys": lambda: cut_lineage(repeated_keys(df.select(*spec.key), spec)),
        "values": lambda: stored.filter(in_set["values"]).select(F.col("_bad").alias(spec.value), F.col("rows").alias("n")),
        "daily": lambda: stored.filter(in_set["daily"]).select(F.col("_day").alias("day"), "rows", "flag_sum", "flag_n", "flagged"),
        "corrs": lambda: stored.filter(in_set["corrs"]).select(spec.entity, F.col("_period").alias("period"), "pairs", "corr"),
    }
    return Summaries(**{name: make() if name in stale else getattr(known, name) for name, make in new.items()})


def can_be_summarised(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> bool:
    """Whether `df` has the columns of the summaries, each of the right kind."""
    needed = [
        (spec.entity, "int"), (spec.time, "datetime"), (spec.value, "int"), (spec.flag, "int"), (spec.feature, "float")
    ]
    return checks.check_contract(df, needed).first()["passed"]


def run_checks_in_one_scan(
    df: DataFrame,
    contract: Sequence[tuple[str, str]] = checks.DEFAULT_CONTRACT,
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
    summaries: Summaries | None = None,
) -> DataFrame:
    """`run_checks` with the default five checks, from `panel_summaries` (or from `summaries`, if given).

    A panel that lacks a column of the summaries, or has one of another kind, is checked check by check.
    """
    if not can_be_summarised(df, spec):
        return checks.run_checks(df, checks.default_checks(contract, spec, th))
    s = panel_summaries(df, spec, th) if summaries is None else summaries
    suite = checks.summary_checks(
        df,
        contract,
        lambda: duplicate_summary_from_counts(s.keys, spec),
        lambda: s.values,
        lambda: s.daily,
        lambda: s.corrs,
        spec,
        th,
    )
    return checks.run_checks(df, suite)
