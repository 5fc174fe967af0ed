"""Column expressions shared by the operators (all built-in Spark functions)."""

from panelq.functions.columns import (
    bucket_micros,
    epoch_micros,
    floor_seconds,
    is_missing,
    period_label,
    time_literal,
    valid_float,
)
from panelq.functions.ranking import global_rank

__all__ = [
    "bucket_micros",
    "epoch_micros",
    "floor_seconds",
    "global_rank",
    "is_missing",
    "period_label",
    "time_literal",
    "valid_float",
]
