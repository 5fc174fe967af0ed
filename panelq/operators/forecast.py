"""Forecasts from a gradient-boosted model that is stored as a table of trees.

A feature counts only by which of the model's thresholds it exceeds. Hours, weekdays and flags have few of them, so the
forecasts for all combinations fit a small table, whatever the panel: it is filled once, and every row is looked up
where it lies, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelq.operators.demand import iso_weekday
from panelq.operators.selection import period_column, violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def forecast_table(trees: Sequence[Row], features: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each feature's thresholds in order, and the forecast for every combination of places between them.

    Place i of a feature holds the values above i of its thresholds; the last place stands for a missing value.
    Inner node i of a tree sends a value at or below its threshold to `left_child[i]`, a missing one to its default
    side; a child c below 0 is the leaf -c - 1.
    """
    steps = [
        np.unique([t for tree in trees for f, t in zip(tree["split_feature"], tree["threshold"], strict=True) if f == name])
        for name in features
    ]
    total = np.zeros([len(s) + 2 for s in steps])

    def add(tree: Row, node: int, places: list[np.ndarray]) -> None:
        if node < 0:
            total[np.ix_(*places)] += tree["leaf_value"][-node - 1]
            return
        at = features.index(tree["split_feature"][node])
        own, missing = places[at], len(steps[at]) + 1
        left = np.where(own == missing, tree["default_left"][node], own <= np.searchsorted(steps[at], tree["threshold"][node]))
        for child, side in ((tree["left_child"][node], left), (tree["right_child"][node], ~left)):
            add(tree, child, [own[side] if i == at else p for i, p in enumerate(places)])

    for tree in trees:
        add(tree, 0 if tree["split_feature"] else -1, [np.arange(n) for n in total.shape])
    return steps, total


def with_forecast(df: DataFrame, trees: Sequence[Row], spec: PanelSpec = DEFAULT_SPEC, name: str = "forecast") -> DataFrame:
    """Add the model's forecast for each row's hour, ISO weekday, holiday flag and week-ago lag (NaN is missing)."""
    inputs = {
        "hour": F.hour(spec.time), "dow": iso_weekday(F.col(spec.time)), "is_holiday": F.col(spec.flag), "lag_1week": F.col(spec.feature),
    }
    steps, total = forecast_table(trees, list(inputs))

    @F.arrow_udf("double")
    def look_up(*columns: pa.Array) -> pa.Array:
        places = []
        for column, own in zip(columns, steps, strict=True):
            values = column.to_numpy(zero_copy_only=False)  # nulls become NaN
            places.append(np.where(np.isnan(values), len(own) + 1, np.searchsorted(own, values)))
        return pa.array(total[tuple(places)])

    return df.withColumn(name, look_up(*(v.cast("double") for v in inputs.values())))


def next_week(latest: DataFrame, days: int, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Inputs for the first `days` (1 to 7) after the panel's last bucket: every zone's valid counts of a week before.

    Expects one row per key. Future days count as regular ones (flag 0).
    """
    last = latest.agg(F.max(spec.time)).scalar()
    t = F.col(spec.time)
    week = F.make_dt_interval(F.lit(7))
    known = F.col(spec.value).isNotNull() & ~violation_condition(spec, th)
    recent = latest.filter((t > last - week) & (t <= last - week + F.make_dt_interval(F.lit(days))) & known)
    return recent.select(
        spec.entity, (t + week).alias(spec.time), F.lit(0).alias(spec.flag), F.col(spec.value).cast("double").alias(spec.feature)
    )


def backtest(
    latest: DataFrame, trees: Sequence[Row], spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per zone and period, the model's error and that of last week's count on rows with a valid count and a lag.

    Expects one row per key.
    """
    value, lag = F.col(spec.value), F.col(spec.feature)
    usable = F.col(spec.time).isNotNull() & value.isNotNull() & ~violation_condition(spec, th) & lag.isNotNull() & ~F.isnan(lag)
    scored = with_forecast(latest.filter(usable), trees, spec).withColumn("period", period_column(latest, spec, th))
    error = F.col("forecast") - value
    return scored.groupBy(spec.entity, "period").agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean_actual"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(lag - value)).alias("naive_mae"),
    )
