"""The five panel checks, the suite that runs them, its summary, verdict and report.

Each check returns a one-row DataFrame of typed figures.  `run_checks` runs
them in order, one small action per check inside its own `try`, so a check
that cannot be evaluated (say, a required column is missing) becomes a failed
error result while the others still run.  Only one row per check reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelq.functions.columns import HISTORICAL, NEW
from panelq.operators.correlation import correlation_shift, entity_correlation, median_correlation
from panelq.operators.duplicates import duplicate_summary
from panelq.operators.flags import day_flag_totals, stuck_flag_figures_from_totals
from panelq.operators.ranges import range_check_figures, range_figures_from_counts
from panelq.sources.sinks import json_text, write_json_document
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

# Spark types accepted for each type family of the column contract.
TYPE_FAMILIES: dict[str, tuple[type, ...]] = {
    "int": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType),
    "datetime": (T.TimestampType, T.TimestampNTZType),
}

# The panel's required columns when no contract table is given.
DEFAULT_CONTRACT = (
    ("PULocationID", "int"),
    ("time_bucket", "datetime"),
    ("trip_count", "int"),
    ("is_holiday", "int"),
    ("lag_1week", "float"),
)

ERROR = "error"
WARNING = "warning"


def contract_from_rows(rows: Sequence[Row]) -> list[tuple[str, str]]:
    """Contract rows (column_name, dtype_family, position) in position order."""
    ordered = sorted(rows, key=lambda r: r["position"])
    return [(r["column_name"], r["dtype_family"]) for r in ordered]


def check_contract(df: DataFrame, contract: Sequence[tuple[str, str]] = DEFAULT_CONTRACT) -> DataFrame:
    """Required columns present (case-sensitive) and, only if none is missing, of the
    right type family.  Reads the schema only; no rows are scanned."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in contract if name not in fields]
    bad: list[str] = []
    if not missing:
        for name, family in contract:
            allowed = TYPE_FAMILIES.get(family, ())
            if not isinstance(fields[name], allowed):
                bad.append(name)
    schema = "passed boolean, missing array<string>, bad_types array<string>"
    return df.sparkSession.createDataFrame([(not missing and not bad, missing, bad)], schema)


def check_unique_key(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """No key repeats; otherwise the rows involved (originals included), zones and time range."""
    return unique_key_verdict(duplicate_summary(df, spec))


def unique_key_verdict(s: DataFrame) -> DataFrame:
    return s.select((F.col("row_count") == 0).alias("passed"), "row_count", "zones", "period_start", "period_end")


def check_value_range(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Every non-null value in range; otherwise count, extremes and the smallest bad values."""
    return value_range_verdict(range_check_figures(df, spec, th))


def value_range_verdict(s: DataFrame) -> DataFrame:
    return s.select((F.col("row_count") == 0).alias("passed"), "row_count", "min_observed", "max_observed", "bad_values")


def check_stuck_flag(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The flag is not stuck.

    With no fully flagged day the check passes without testing the rate
    ceiling, even at a high flag rate.  Otherwise it fails when the longest
    run of stuck days exceeds `max_run_days` or the overall rate exceeds
    `max_flag_rate`.
    """
    return stuck_flag_verdict(stuck_flag_figures_from_totals(day_flag_totals(df, spec)), th)


def stuck_flag_verdict(s: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    too_long = F.col("longest_run_days") > F.lit(th.max_run_days)
    too_high = F.coalesce(F.col("overall_rate") > F.lit(th.max_flag_rate), F.lit(False))
    passed = (F.col("runs") == 0) | ~(too_long | too_high)
    return s.select(
        passed.alias("passed"),
        "overall_rate",
        F.col("longest_run_days").cast("int").alias("longest_run_days"),
        "longest_run_start",
        "longest_run_end",
    )


def check_correlation_drift(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Warn when zones' value-to-lag correlation collapses in the new period.

    A zone is broken when its new corr is below the floor and has dropped by
    at least `min_corr_drop` from history.  Medians cover every zone with a
    corr in that period.  With no complete pair in either period the check
    passes as insufficient data.
    """
    return correlation_drift_verdict(entity_correlation(df, spec, th), spec, th)


def correlation_drift_verdict(
    corrs: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The drift check from per-entity, per-period correlations."""
    shift = correlation_shift(corrs, spec, th)
    broken = shift.filter("broken").agg(F.array_sort(F.collect_list(spec.entity))).scalar()
    medians = median_correlation(corrs)

    def median_of(period: str):
        return medians.filter(F.col("period") == period).agg(F.max("median")).scalar()

    summary = corrs.agg(
        F.count(F.when(F.col("period") == HISTORICAL, F.lit(1))).alias("_hist"),
        F.count(F.when(F.col("period") == NEW, F.lit(1))).alias("_new"),
    ).select("*", median_of(HISTORICAL).alias("_mh"), median_of(NEW).alias("_mn"))
    insufficient = (F.col("_hist") == 0) | (F.col("_new") == 0)
    zones = F.when(insufficient, F.array().cast("array<bigint>")).otherwise(F.coalesce(broken, F.array().cast("array<bigint>")))
    return summary.select(
        F.when(insufficient, F.lit(True)).otherwise(F.size(zones) == 0).alias("passed"),
        insufficient.alias("insufficient"),
        zones.cast("array<bigint>").alias("broken_zones"),
        F.when(~insufficient, F.col("_mh")).alias("median_hist"),
        F.when(~insufficient, F.col("_mn")).alias("median_new"),
    )


@dataclass(frozen=True)
class Check:
    """One entry of the suite: its result name, severity and how to compute it."""

    name: str
    severity: str
    run: Callable[[DataFrame], DataFrame]
    describe: Callable[[Row], str]
    figures_when_passed: bool = False


def _msg_schema(r: Row) -> str:
    if r["missing"]:
        return f"Missing required columns: {', '.join(r['missing'])}"
    if r["bad_types"]:
        return f"Columns with a type outside their family: {', '.join(r['bad_types'])}"
    return "All required columns are present with the expected type families"


def _msg_duplicates(r: Row) -> str:
    if r["passed"]:
        return "No repeated natural keys"
    return f"{r['row_count']:,} rows share a repeated natural key, in {len(r['zones'])} zones"


def _msg_range(r: Row) -> str:
    if r["passed"]:
        return "All trip counts lie in the valid range"
    return f"{r['row_count']:,} trip counts outside the valid range (min {r['min_observed']}, max {r['max_observed']})"


def _msg_stuck(r: Row) -> str:
    if r["longest_run_days"] is None:
        return "No day has every row flagged"
    verdict = "within limits" if r["passed"] else "stuck"
    return (
        f"Longest run of fully flagged days: {r['longest_run_days']} from {r['longest_run_start']}; "
        f"overall rate {r['overall_rate']:.2%}; {verdict}"
    )


def _msg_drift(r: Row) -> str:
    if r["insufficient"]:
        return "Insufficient data: a period has no complete value and lag pair"
    if r["passed"]:
        return f"No zone lost its lag correlation (median {r['median_hist']:.3f} then {r['median_new']:.3f})"
    return f"{len(r['broken_zones'])} zones lost their lag correlation (median {r['median_hist']:.3f} then {r['median_new']:.3f})"


def default_checks(
    contract: Sequence[tuple[str, str]] = DEFAULT_CONTRACT,
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> list[Check]:
    names = th.check_names
    return [
        Check(names[0], ERROR, lambda df: check_contract(df, contract), _msg_schema),
        Check(names[1], ERROR, lambda df: check_unique_key(df, spec), _msg_duplicates),
        Check(names[2], ERROR, lambda df: check_value_range(df, spec, th), _msg_range),
        Check(names[3], ERROR, lambda df: check_stuck_flag(df, spec, th), _msg_stuck, figures_when_passed=True),
        Check(names[4], WARNING, lambda df: check_correlation_drift(df, spec, th), _msg_drift, figures_when_passed=True),
    ]


def summary_checks(
    schema_df: DataFrame,
    contract: Sequence[tuple[str, str]],
    duplicates: Callable[[], DataFrame],
    values: Callable[[], DataFrame],
    daily: Callable[[], DataFrame],
    corrs: Callable[[], DataFrame],
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> list[Check]:
    """The five checks computed from summaries instead of the rows: the one-row duplicate
    summary, violating values (value, `n`), per-day flag totals and per-entity,
    per-period correlations.  `schema_df` supplies the schema."""
    names = th.check_names
    return [
        Check(names[0], ERROR, lambda _: check_contract(schema_df, contract), _msg_schema),
        Check(names[1], ERROR, lambda _: unique_key_verdict(duplicates()), _msg_duplicates),
        Check(names[2], ERROR, lambda _: value_range_verdict(range_figures_from_counts(values(), spec, th)), _msg_range),
        Check(
            names[3], ERROR, lambda _: stuck_flag_verdict(stuck_flag_figures_from_totals(daily()), th), _msg_stuck,
            figures_when_passed=True,
        ),
        Check(
            names[4], WARNING, lambda _: correlation_drift_verdict(corrs(), spec, th), _msg_drift, figures_when_passed=True
        ),
    ]


RESULT_SCHEMA = "position int, name string, severity string, passed boolean, message string, details string"


def run_checks(df: DataFrame, checks: Sequence[Check] | None = None) -> DataFrame:
    """Run the checks in order; one row per check (position, name, severity, passed,
    message, details as a JSON object)."""
    results = []
    for position, check in enumerate(checks or default_checks(), start=1):
        try:
            out = check.run(df)
            figures = [c for c in out.columns if c != "passed"]
            row = out.select("*", json_text(F.struct(*figures)).alias("_details")).first()
            has_figures = any(row[c] not in (None, [], 0, False) for c in figures)
            show = (not row["passed"]) or (check.figures_when_passed and has_figures)
            details = row["_details"] if show else "{}"
            results.append((position, check.name, check.severity, bool(row["passed"]), check.describe(row), details))
        except Exception as exc:  # isolate a check that cannot be evaluated
            message = f"Check could not be evaluated: {type(exc).__name__}: {exc}"
            results.append((position, check.name, ERROR, False, message, "{}"))
    return df.sparkSession.createDataFrame(results, RESULT_SCHEMA)


def check_summary(results: DataFrame) -> DataFrame:
    """total, passed, failed errors and failed warnings."""
    failed = ~F.col("passed")
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("passed"), F.lit(1))).alias("passed"),
        F.count(F.when(failed & (F.col("severity") == ERROR), F.lit(1))).alias("errors"),
        F.count(F.when(failed & (F.col("severity") == WARNING), F.lit(1))).alias("warnings"),
    )


def quality_gate(results: DataFrame) -> DataFrame:
    """Summary plus the verdict: accepted with no failed error; strictly accepted
    with no failed error or warning."""
    s = check_summary(results)
    return s.select(
        "*",
        (F.col("errors") == 0).alias("accepted"),
        ((F.col("errors") == 0) & (F.col("warnings") == 0)).alias("accepted_strict"),
    )


def quality_report(results: DataFrame, source_path: str, strict: bool = False) -> DataFrame:
    """One row with the report as JSON text: source path, summary, verdict and checks in order.

    The verdict is `reject` on any failed error, when strict also on any failed warning, else `pass`.
    """
    s = quality_gate(results)
    accepted = F.col("accepted_strict" if strict else "accepted")
    checks = results.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "name", "severity", "passed", "message", "details"))),
            lambda c: F.struct(
                c["name"].alias("name"),
                c["severity"].alias("severity"),
                c["passed"].alias("passed"),
                c["message"].alias("message"),
                F.parse_json(c["details"]).alias("details"),
            ),
        )
    ).scalar()
    doc = s.select(
        F.struct(
            F.lit(source_path).alias("parquet"),
            F.struct("total", "passed", "errors", "warnings").alias("summary"),
            F.lit(strict).alias("strict"),
            F.when(accepted, "pass").otherwise("reject").alias("verdict"),
            checks.alias("checks"),
        ).alias("doc")
    )
    return doc.select(json_text(F.col("doc")).alias("value"))


def write_quality_report(
    results: DataFrame, source_path: str, path: str, dry_run: bool = False, strict: bool = False
) -> str | None:
    return write_json_document(quality_report(results, source_path, strict), path, dry_run=dry_run)


def read_contract(spark: SparkSession, contract_df: DataFrame) -> list[tuple[str, str]]:
    from panelq.sources.tables import read_config_rows

    return contract_from_rows(read_config_rows(contract_df, "position"))
