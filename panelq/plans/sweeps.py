"""Coverage sweeps: how well the checks detect each planted fault."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.plans.inject import CONTAMINATION, OUT_OF_RANGE, STUCK_FLAG, FaultPlan, InjectionError, apply_plan, plans_present
from panelq.plans.summaries import Summaries, can_be_summarised, panel_summaries, run_checks_in_one_scan
from panelq.spec import DEFAULT_SPEC, PanelSpec

SWEEP_SCHEMA = (
    "plan_id bigint, fault_type string, applied boolean, failed_before array<string>, "
    "failed_after array<string>, newly_failed array<string>"
)


def failed_checks(
    df: DataFrame, contract: Sequence[tuple[str, str]], spec: PanelSpec = DEFAULT_SPEC, summaries: Summaries | None = None
) -> list[str]:
    """Names of the five checks that fail on `df` (five result rows at most)."""
    rows = run_checks_in_one_scan(df, contract, spec, summaries=summaries).filter(~F.col("passed")).select("name").collect()
    return sorted(r["name"] for r in rows)


def detection_power_sweep(
    clean: DataFrame, plans: Sequence[FaultPlan], contract: Sequence[tuple[str, str]], spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per plan, applied alone to the clean table: which checks fail before and after.

    Every plan starts from `clean`, which should be a stored table. A fault that changes one column and adds no rows
    leaves most summaries behind the checks as they are; only those that read the column are computed anew.
    """
    column = {OUT_OF_RANGE: spec.value, STUCK_FLAG: spec.flag, CONTAMINATION: spec.feature}
    known = panel_summaries(clean, spec) if can_be_summarised(clean, spec) else None
    before = failed_checks(clean, contract, spec, known)
    present = plans_present(clean, plans, spec)
    rows = []
    for plan in plans:
        try:
            faulty, _ = apply_plan(clean, plan, present, spec)
        except InjectionError:
            rows.append((plan.plan_id, plan.fault_type, False, before, [], []))
            continue
        reused = None
        if known and plan.fault_type in column:
            reused = panel_summaries(faulty, spec, known=known, changed=[column[plan.fault_type]])
        after = failed_checks(faulty, contract, spec, reused)
        rows.append((plan.plan_id, plan.fault_type, True, before, after, sorted(set(after) - set(before))))
    return clean.sparkSession.createDataFrame(rows, SWEEP_SCHEMA)
