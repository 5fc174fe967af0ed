"""Scalar column helpers.

All helpers return JVM-side expressions so they stay inside whole-stage
codegen and let Catalyst fold literals and push filters into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampNTZType

HISTORICAL = "historical"
NEW = "new"

_EPOCH = "1970-01-01 00:00:00"


def _text(value: str | _dt.datetime | _dt.date) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def time_literal(value: str | _dt.datetime | _dt.date, dtype: DataType | None = None) -> Column:
    """A timestamp literal in the column's own type.

    A zoneless column gets a zoneless literal; a zoned column gets the literal
    read in the session time zone.  Comparing like with like keeps the filter
    pushable to Parquet.
    """
    return F.lit(_text(value)).cast(dtype or TimestampNTZType())


def time_type(df: DataFrame, column: str) -> DataType:
    return df.schema[column].dataType


def period_label(time: Column, cutoff: Column) -> Column:
    """'historical' before the cutoff, 'new' at or after it, null for a null time."""
    return F.when(time < cutoff, F.lit(HISTORICAL)).when(time >= cutoff, F.lit(NEW))


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN in a floating column (NaN is not null in Spark)."""
    col = F.col(column)
    if is_float_type(df.schema[column].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def valid_float(column: str) -> Column:
    """The value, or null when it is NaN."""
    return F.nanvl(F.col(column), F.lit(None).cast("double"))


def epoch_micros(time: Column, dtype: DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 00:00 in the column's own clock."""
    return F.timestamp_diff("MICROSECOND", time_literal(_EPOCH, dtype), time)


def bucket_micros(minutes: int) -> int:
    return minutes * 60 * 1_000_000


def floor_seconds(micros: Column) -> Column:
    """Whole seconds, rounded down (also for negative values)."""
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
