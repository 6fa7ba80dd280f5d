"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

LANDED = ["demand_pages", "weather_pages", "model_forecasts"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized(cur.fetchall())


def differences(spark_result, sql_result, limit: int = 5) -> list[str]:
    """Human-readable differences (empty when the results agree)."""
    (scols, srows), (qcols, qrows) = spark_result, sql_result
    out = []
    if scols != qcols:
        out.append(f"columns differ: {scols} vs {qcols}")
    if len(srows) != len(qrows):
        out.append(f"row counts differ: spark {len(srows)} vs sql {len(qrows)}")
    from collections import Counter

    cs, cq = Counter(srows), Counter(qrows)
    only_s = list((cs - cq).elements())[:limit]
    only_q = list((cq - cs).elements())[:limit]
    if only_s:
        out.append(f"only in spark: {only_s}")
    if only_q:
        out.append(f"only in sql: {only_q}")
    return out
