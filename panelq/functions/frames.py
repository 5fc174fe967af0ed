"""Frame-level helpers: null-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where null equals null (a plain equi-join drops null keys).

    Spark plans `<=>` as an ordinary hash or sort-merge equi-join, so adaptive
    execution can still broadcast a small side or split a skewed key.
    """
    renamed = {k: f"_rk_{k}" for k in keys}
    r = right
    for k, alias in renamed.items():
        r = r.withColumnRenamed(k, alias)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[alias]) for k, alias in renamed.items()])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*renamed.values())
