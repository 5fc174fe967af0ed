"""The findings record of an investigation, as one row and as a JSON document.

Every part (periods, duplicates, bad values, the longest stuck-flag run and
weakly correlated zones) is an aggregate turned into a scalar subquery.
The parts come from the one-scan summaries of the check suite, so the panel is
read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL
from panelq.operators.duplicates import duplicate_summary_from_counts
from panelq.operators.flags import longest_run, runs_of_days, stuck_days_from_totals
from panelq.sources.sinks import json_text, write_json_document
from panelq.plans.summaries import Summaries
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def investigate_from_summaries(
    spark: SparkSession, s: Summaries, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The same record from the one-scan summaries (`panel_summaries`), without reading the
    panel again: the span and the stuck run come from the daily totals, and the flagged
    rows inside the run are the daily flagged counts of its days."""
    span = s.daily.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    dups = duplicate_summary_from_counts(s.keys, spec)
    bad_row = s.values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"), F.array_sort(F.collect_list(spec.value)).alias("v")
    )
    run = longest_run(runs_of_days(stuck_days_from_totals(s.daily).select("day")))
    start, end = run.agg(F.min("start")).scalar(), run.agg(F.min("end")).scalar()
    in_run = s.daily.filter((F.col("day") >= start) & (F.col("day") <= end))
    stuck_rows = in_run.agg(F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint")).scalar()
    weak = s.corrs.filter(
        (F.col("period") == HISTORICAL) & F.col("corr").isNotNull() & (F.col("corr") < F.lit(th.weak_hist_corr))
    )
    weak_ids = weak.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("corr", spec.entity))), lambda x: x[spec.entity])
    ).scalar()
    return _record(spark, span, dups, bad_row, run, stuck_rows, weak_ids, th)


def _record(spark: SparkSession, span, dups, bad_row, run, stuck_rows, weak_ids, th: Thresholds) -> DataFrame:
    cutoff_day = F.to_date(F.lit(th.cutoff))

    def one(frame: DataFrame) -> F.Column:
        return frame.select(F.struct(*frame.columns)).scalar()

    s, d, b, r = one(span), one(dups), one(bad_row), one(run.select("start", "end"))
    return spark.range(1).select(
        s["a"].alias("baseline_start"),
        F.date_sub(cutoff_day, 1).alias("baseline_end"),
        cutoff_day.alias("new_start"),
        s["b"].alias("new_end"),
        d["row_count"].alias("dup_row_count"),
        d["zones"].alias("dup_zones"),
        d["period_start"].alias("dup_start"),
        d["period_end"].alias("dup_end"),
        b["n"].alias("oor_row_count"),
        b["v"].alias("oor_values"),
        r["start"].alias("stuck_start"),
        r["end"].alias("stuck_end"),
        stuck_rows.alias("stuck_rows"),
        F.coalesce(weak_ids, F.array().cast("array<bigint>")).alias("low_corr_zones"),
    )


def findings_document(findings: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The findings as one JSON document, with the natural key, valid range and thresholds."""
    doc = findings.select(
        F.struct(
            F.struct(F.col("baseline_start").alias("start"), F.col("baseline_end").alias("end")).alias("baseline_period"),
            F.struct(F.col("new_start").alias("start"), F.col("new_end").alias("end")).alias("new_period"),
            F.struct(
                F.struct(
                    F.col("dup_zones").alias("affected_zones"),
                    F.col("dup_start").alias("period_start"),
                    F.col("dup_end").alias("period_end"),
                    F.col("dup_row_count").alias("row_count"),
                    F.array(*[F.lit(k) for k in spec.key]).alias("natural_key"),
                ).alias("duplicates"),
                F.struct(
                    F.col("oor_row_count").alias("row_count"),
                    F.col("oor_values").alias("bad_values"),
                    F.array(F.lit(th.value_min), F.lit(th.value_max)).alias("valid_range"),
                ).alias("out_of_range_trip_count"),
                F.struct(
                    F.col("stuck_start").alias("period_start"),
                    F.col("stuck_end").alias("period_end"),
                    F.col("stuck_rows").alias("row_count"),
                    F.lit(th.max_flag_rate).alias("expected_rate_max"),
                ).alias("is_holiday_stuck"),
                F.struct(
                    F.col("low_corr_zones").alias("affected_zones"),
                    F.lit(th.weak_hist_corr).alias("correlation_threshold"),
                    F.lit(th.corr_floor).alias("expected_correlation_min"),
                ).alias("lag_1week_cross_contamination"),
            ).alias("issues"),
        ).alias("doc")
    )
    return doc.select(json_text(F.col("doc")).alias("value"))


def write_findings(findings: DataFrame, path: str, dry_run: bool = False) -> str | None:
    return write_json_document(findings_document(findings), path, dry_run=dry_run)
