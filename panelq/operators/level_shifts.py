"""Dates on which a series moved to another level, by the cheapest division into segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.operators.selection import violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

TIE = 1e-9  # costs that differ by less than this share are equal


def cheapest_segments(values: np.ndarray, least: int) -> list[int]:
    """Starts of all segments but the first in the cheapest division into segments of at least `least` values.

    A segment costs the sum of its squared deviations from its mean, each one after the first also ln(n) times the
    variance of all values. Of equally cheap divisions, the one with the fewest segments and then the earliest starts.

    Works from the end: the best division of the values from i on follows from the best ones further on. A next start
    that costs more than another division even without the price of a segment can never win further left, so it is
    dropped and long series stay cheap.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return []
    centred = values - values.mean()
    total, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    price = np.log(n) * squares[-1] / n
    tie = TIE * squares[-1]

    def spread(a: int, b: np.ndarray | int) -> np.ndarray:
        return np.maximum(squares[b] - squares[a] - (total[b] - total[a]) ** 2 / (b - a), 0)

    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    starts, dropped_at = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(n - least, -1, -1):
        if i + least <= n - least:  # a next segment can start there from now on
            starts, dropped_at = np.append(starts, i + least), np.append(dropped_at, -1)
        ends = np.append(starts, n)
        costs = spread(i, ends) + np.append(cost[starts] + price, 0)
        best = costs.min()
        equal = np.flatnonzero(costs <= best + tie)
        counts = np.append(count[starts] + 1, 0)[equal]
        choice = equal[np.lexsort((ends[equal], counts))[0]]
        cost[i], count[i], following[i] = costs[choice], np.append(count[starts] + 1, 0)[choice], ends[choice]
        # From `least` values further left on, starting a segment at i is at least as good.
        worse = (costs[:-1] > best + price + tie) & (dropped_at < 0)
        dropped_at[worse] = i
        alive = (dropped_at < 0) | (i - 1 > dropped_at - least)
        starts, dropped_at = starts[alive], dropped_at[alive]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def level_shifts(
    latest: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS, least_days: int = 7
) -> DataFrame:
    """Per entity and shift: its date and the mean of the daily means before and after it, up to the next shifts.

    Expects one row per key; rows without a time or with a value out of range don't count, nor do dates without any
    others. An entity's series has one value per date, so the time span bounds it and it is divided in one piece.
    """
    valid = latest.filter(F.col(spec.time).isNotNull() & F.col(spec.value).isNotNull() & ~violation_condition(spec, th))
    daily = valid.groupBy(spec.entity, F.to_date(spec.time).alias("day")).agg(F.avg(spec.value).alias("level"))
    series = daily.groupBy(spec.entity).agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("series"))

    @F.arrow_udf("array<struct<at:int,level_before:double,level_after:double>>")
    def shifts(levels: pa.Array) -> pa.Array:
        found = []
        for values in levels:
            values = np.array(values.as_py())
            cuts = cheapest_segments(values, least_days)
            means = [float(part.mean()) for part in np.split(values, cuts)]
            found.append([
                {"at": at, "level_before": a, "level_after": b} for at, a, b in zip(cuts, means, means[1:], strict=False)
            ])
        return pa.array(found, pa.list_(pa.struct([("at", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())])))

    cut = series.select(spec.entity, F.col("series.day").alias("days"), F.inline(shifts("series.level")))
    return cut.select(spec.entity, F.get("days", F.col("at")).alias("shift_date"), "level_before", "level_after")
