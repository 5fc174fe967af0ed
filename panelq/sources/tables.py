"""Table locations and readers.

A tables folder holds one Parquet table per name (`<name>.parquet`).  The
panel is read lazily, so filters and projections of each job reach the
Parquet scan.  Small configuration tables (fault plans, the column contract)
are read to the driver as parameters; their size does not follow the panel's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

PANEL = "demand_enriched"
ZONES = "zone_lookup"
PLANS = "fault_plans"
CONTRACT = "panel_contract"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_config_rows(df: DataFrame, order_by: str) -> list[Row]:
    """All rows of a configuration table, in order."""
    return df.orderBy(order_by).collect()
