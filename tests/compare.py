"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("demand_enriched", "zone_lookup", "fault_plans", "panel_contract")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(digits - 1 - mag, 0)) if mag >= 0 else round(f, digits - mag)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime().isoformat(sep=" ")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalised_rows(rows: list[tuple], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in rows)


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_df, expected: tuple[list[str], list[tuple]], digits: int = 9) -> str | None:
    """None when both hold the same rows (columns matched by name); otherwise a short description."""
    cols = spark_df.columns
    ref_cols, ref_rows = expected
    if sorted(cols) != sorted(ref_cols):
        return f"columns differ: spark {cols} duckdb {ref_cols}"
    pick = [ref_cols.index(c) for c in cols]
    a = normalised_rows([tuple(r) for r in spark_df.collect()], digits)
    b = normalised_rows([tuple(r[i] for i in pick) for r in ref_rows], digits)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (
        f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; "
        f"only spark {list(only_a.items())[:3]}; only duckdb {list(only_b.items())[:3]}"
    )
