"""The five checks replayed on the panel as it stood at the end of each landing day.

The panel is not checked anew for every day. What each day's rows change is counted once: rows that join a
repeated key, values out of range, flags per date, and the sums behind each entity's correlations. Running totals
over the landing days then give the state at the end of every day, so the work does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL, NEW
from panelq.operators.selection import period_column, violation_condition
from panelq.plans import checks
from panelq.session import cut_lineage
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

LANDED = "_landed"


def _so_far(*keys: str):
    """All rows of the same keys that landed up to and including a day."""
    return Window.partitionBy(*keys).orderBy(LANDED).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def repeated_rows_added(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per landing day: by how much the number of rows with a repeated key grew."""
    counts = rows.groupBy(*spec.key, LANDED).agg(F.count(F.lit(1)).alias("n"))
    after = F.sum("n").over(_so_far(*spec.key))
    involved = lambda n: F.when(n > 1, n).otherwise(0)
    grown = counts.select(LANDED, (involved(after) - involved(after - F.col("n"))).alias("repeated"))
    return grown.groupBy(LANDED).agg(F.sum("repeated").alias("repeated"))


def _moments(x: Column, y: Column, period: str) -> dict[str, Column]:
    """Sums that add up from day to day and give the correlation of complete pairs."""
    return {
        f"n_{period}": F.count(x), f"x_{period}": F.sum(x), f"y_{period}": F.sum(y), f"xx_{period}": F.sum(x * x),
        f"yy_{period}": F.sum(y * y), f"xy_{period}": F.sum(x * y), f"x0_{period}": F.min(x), f"x1_{period}": F.max(x),
        f"y0_{period}": F.min(y), f"y1_{period}": F.max(y),
    }


def _correlation(period: str) -> Column:
    n, x, y, xx, yy, xy = (F.col(f"{name}_{period}") for name in ("n", "x", "y", "xx", "yy", "xy"))
    varies = (F.col(f"x0_{period}") < F.col(f"x1_{period}")) & (F.col(f"y0_{period}") < F.col(f"y1_{period}"))
    return F.when(varies, F.try_divide(n * xy - x * y, F.sqrt(n * xx - x * x) * F.sqrt(n * yy - y * y)))


def broken_entities_added(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per landing day: by how much the number of entities that lost their lag correlation grew (or fell)."""
    x, y = F.col(spec.feature).cast("double"), F.col(spec.value).cast("double")
    complete = x.isNotNull() & ~F.isnan(x) & y.isNotNull()
    period = period_column(df, spec, th)
    sums = {}
    for name in (HISTORICAL, NEW):
        inside = complete & (period == name)
        sums |= _moments(F.when(inside, x), F.when(inside, y), name)
    daily = df.groupBy(spec.entity, LANDED).agg(*[c.alias(name) for name, c in sums.items()])
    merge = {"0": F.min, "1": F.max}
    states = daily.select(
        spec.entity, LANDED, *[merge.get(name.split("_")[0][-1], F.sum)(name).over(_so_far(spec.entity)).alias(name) for name in sums]
    ).select(spec.entity, LANDED, _correlation(HISTORICAL).alias("before"), _correlation(NEW).alias("now"))
    lost = (F.col("now") < th.corr_floor) & (F.col("before") - F.col("now") >= th.min_corr_drop)
    states = states.select(spec.entity, LANDED, F.coalesce(lost, F.lit(False)).cast("int").alias("broken"))
    change = F.col("broken") - F.lag("broken", 1, 0).over(Window.partitionBy(spec.entity).orderBy(LANDED))
    return states.select(LANDED, change.alias("broken")).groupBy(LANDED).agg(F.sum("broken").alias("broken"))


def longest_stuck_runs(flags: DataFrame, days: DataFrame) -> DataFrame:
    """Per landing day with a fully flagged date: the longest run of such dates, as known at its end.

    `flags` has the flag totals per date and landing day. Only fully flagged dates are repeated for the landing days on
    which they were so; both are dates, whose number the time span bounds.
    """
    total = lambda name: F.sum(name).over(_so_far("date"))
    until = F.lead(LANDED).over(Window.partitionBy("date").orderBy(LANDED))
    last = F.date_add(days.agg(F.max(LANDED)).scalar(), 1)
    stuck = flags.filter("date is not null").select(
        "date", LANDED, total("flag_sum").alias("flag_sum"), total("flag_n").alias("flag_n"), F.coalesce(until, last).alias("until")
    ).filter("flag_n > 0 and flag_sum = flag_n")
    known = stuck.select("date", F.explode(F.sequence(LANDED, F.date_sub("until", 1))).alias(LANDED)).join(days, LANDED, "left_semi")
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(LANDED).orderBy("date")))
    runs = known.select(LANDED, run.alias("run")).groupBy(LANDED, "run").agg(F.count(F.lit(1)).alias("length"))
    return runs.groupBy(LANDED).agg(F.max("length").alias("longest"))


def validation_history(
    df: DataFrame,
    contract: Sequence[tuple[str, str]] = checks.DEFAULT_CONTRACT,
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One row per landing day and check: day, position, name, passed, failing.

    `failing` is the check's figure at the end of that day: columns that break the contract, rows with a repeated key,
    values out of range, days of the longest stuck run, entities that lost their correlation. Days on which nothing
    landed have no rows, and rows without a landing time never count. An empty panel gives no rows.
    """
    schema = checks.check_contract(df, contract).first()
    rows = df.withColumn(LANDED, F.to_date(spec.ingested)).filter(F.col(LANDED).isNotNull())
    flag = F.col(spec.flag)
    flags = cut_lineage(rows.groupBy(LANDED, F.to_date(spec.time).alias("date")).agg(
        F.sum(flag).alias("flag_sum"), F.count(flag).alias("flag_n"),
        F.count(F.when(violation_condition(spec, th), F.lit(1))).alias("outside"),
    ))
    days = flags.groupBy(LANDED).agg(*[F.sum(c).alias(c) for c in ("flag_sum", "flag_n", "outside")])
    changes = days.join(repeated_rows_added(rows, spec), LANDED).join(broken_entities_added(rows, spec, th), LANDED)
    # One row per landing day from here on.
    running = Window.orderBy(LANDED).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = changes.select(
        LANDED, *[F.sum(c).over(running).alias(c) for c in ("flag_sum", "flag_n", "outside", "repeated", "broken")]
    ).join(longest_stuck_runs(flags, days.select(LANDED)), LANDED, "left")
    longest = F.coalesce("longest", F.lit(0))
    often = F.coalesce(F.try_divide("flag_sum", "flag_n") > th.max_flag_rate, F.lit(False))
    wrong = F.lit(len(schema["missing"]) + len(schema["bad_types"]))
    results = [
        (wrong == 0, wrong), (F.col("repeated") == 0, F.col("repeated")), (F.col("outside") == 0, F.col("outside")),
        ((longest == 0) | ~((longest > th.max_run_days) | often), longest), (F.col("broken") == 0, F.col("broken")),
    ]
    return state.select(F.col(LANDED).alias("day"), F.inline(F.array(*[
        F.struct(
            F.lit(position).alias("position"), F.lit(name).alias("name"), passed.alias("passed"), failing.cast("long").alias("failing")
        )
        for position, (name, (passed, failing)) in enumerate(zip(th.check_names, results, strict=True), start=1)
    ])))
