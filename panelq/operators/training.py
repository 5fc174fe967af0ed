"""Training of a demand model: gradient-boosted regression trees on the hour, weekday, holiday flag and last week's count.

The trees see a count only through steps of 1 up to 64 and of 5 % beyond. With 24 hours, 7 weekdays and the flag, rows
then differ in a bounded number of ways (under 100,000 for the panel's range), so one aggregate over all rows holds
everything that squared errors depend on: rows and sum of counts per way. The trees are grown from that table, whatever
the size of the panel.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.operators.demand import iso_weekday
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

TREES_SCHEMA = (
    "tree_id bigint, split_feature array<string>, threshold array<double>, default_left array<boolean>, "
    "left_child array<bigint>, right_child array<bigint>, leaf_value array<double>"
)
FEATURES = ("hour", "dow", "is_holiday", "lag_1week")
FINE, GROWTH = 64, 1.05


def feature_steps(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows and sum of values per combination of feature steps; a missing feature is null.

    `df` holds rows with a value. Counts outside the valid range take its nearest end.
    """
    lag = F.col(spec.feature)
    over = F.least(F.greatest(lag, F.lit(th.value_min)), F.lit(th.value_max)) - th.value_min
    step = F.when(over <= FINE + 0.5, F.ceil(over - 0.5)).otherwise(FINE + F.ceil(F.log(over / (FINE + 0.5)) / math.log(GROWTH)))
    return df.groupBy(
        F.hour(spec.time).alias("hour"), iso_weekday(F.col(spec.time)).alias("dow"),
        (F.col(spec.flag) > 0).cast("int").alias("is_holiday"), F.when(lag.isNotNull() & ~F.isnan(lag), step).cast("int").alias("lag_1week"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(spec.value).alias("total"))


def upper_end(feature: str, step: int, th: Thresholds = DEFAULT_THRESHOLDS) -> float:
    """The value up to which a feature belongs to a step or an earlier one; none does before step 0."""
    if step < 0:
        return -math.inf
    if feature != "lag_1week":
        return step + 0.5
    return th.value_min + (step + 0.5 if step <= FINE else (FINE + 0.5) * GROWTH ** (step - FINE))


def best_split(steps: np.ndarray, rows: np.ndarray, rest: np.ndarray, least: int) -> tuple[float, int, int, bool] | None:
    """Gain, feature, last step on the left and side of missing values of the split that lowers the squared error most.

    Missing values are step -1; after a split at -1 only they are on the left. Both sides keep at least `least` rows.
    None if no split helps.
    """
    best, n, g = None, rows.sum(), rest.sum()
    for feature in range(steps.shape[1]):
        at = steps[:, feature] + 1
        count, sums = np.bincount(at, rows), np.bincount(at, rest)
        for missing_left in ((False, True) if count[0] else (True,)):
            left_n, left_g = np.cumsum(count[1:]) - count[1:], np.cumsum(sums[1:]) - sums[1:]
            if missing_left:
                left_n, left_g = left_n + count[0], left_g + sums[0]
            fits = (left_n >= least) & (n - left_n >= least)
            if fits.any():
                gain = np.full(len(fits), -np.inf)
                gain[fits] = left_g[fits] ** 2 / left_n[fits] + (g - left_g[fits]) ** 2 / (n - left_n[fits]) - g * g / n
                found = (float(gain.max()), feature, int(gain.argmax()) - 1, missing_left)
                if found[0] > 1e-9 and (best is None or found[0] > best[0]):
                    best = found
    return best


def grow_tree(steps: np.ndarray, rows: np.ndarray, rest: np.ndarray, leaves: int, least: int):
    """One tree, always splitting the leaf that gains most: its inner nodes, and the leaf number of every combination."""
    leaf = np.zeros(len(rows), np.int64)
    splits = {0: best_split(steps, rows, rest, least)}
    parent: dict[int, tuple[int, str]] = {}
    nodes: list[dict] = []
    while len(splits) < leaves and any(splits.values()):
        at = max((k for k in splits if splits[k]), key=lambda k: splits[k][0])
        _, feature, step, missing_left = splits[at]
        new, value = len(splits), steps[:, feature]
        left = np.where(value < 0, missing_left, value <= step)
        leaf[(leaf == at) & ~left] = new
        if at in parent:
            above, side = parent[at]
            nodes[above][side] = len(nodes)
        parent[at], parent[new] = (len(nodes), "left"), (len(nodes), "right")
        nodes.append({"feature": feature, "step": step, "missing_left": missing_left, "left": -at - 1, "right": -new - 1})
        for k in (at, new):
            inside = leaf == k
            splits[k] = best_split(steps[inside], rows[inside], rest[inside], least)
    return nodes, leaf


def train_trees(
    df: DataFrame, trees: int = 40, leaves: int = 16, rate: float = 0.15, least: int = 20, spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """A model of `trees` trees that forecasts the value of the rows of `df`; without rows, a model without trees.

    Every tree has up to `leaves` leaves of at least `least` rows and corrects the share `rate` of what the trees before
    it leave. The same rows give the same model, in whatever order they lie.
    """
    table = feature_steps(df.filter(F.col(spec.value).isNotNull()), spec, th).orderBy(*FEATURES).toPandas()
    found = []
    if len(table):
        steps = table[list(FEATURES)].fillna(-1).to_numpy(np.int64)
        rows, total = table["rows"].to_numpy(np.float64), table["total"].to_numpy(np.float64)
        start = total.sum() / rows.sum()
        forecast = np.full(len(rows), start)
        for tree in range(1, trees + 1):
            rest = total - rows * forecast
            nodes, leaf = grow_tree(steps, rows, rest, leaves, least)
            value = rate * np.bincount(leaf, rest) / np.bincount(leaf, rows)
            forecast += value[leaf]
            found.append((
                tree, [FEATURES[n["feature"]] for n in nodes], [upper_end(FEATURES[n["feature"]], n["step"], th) for n in nodes],
                [n["missing_left"] for n in nodes], [n["left"] for n in nodes], [n["right"] for n in nodes],
                (value + (start if tree == 1 else 0)).tolist(),
            ))
    return df.sparkSession.createDataFrame(found, TREES_SCHEMA)
