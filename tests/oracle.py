"""Compare a query's rows with its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("site_records", "carrier_messages", "poi_records", "sitecount_writes", "sitecount_lookups", "site_extracts", "keyed_messages")


def norm(v, digits=9):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def duck_rows(sf_dir: str, sql: str, digits: int = 9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x, digits) for x in r) for r in rel.fetchall()]


def spark_rows(df, digits: int = 9):
    return df.columns, [tuple(norm(x, digits) for x in r) for r in df.collect()]


def compare(df, sf_dir: str, sql: str, digits: int = 9) -> str | None:
    """None when equal as multisets of rows with equal column names, floats to
    ``digits`` decimals; else a message."""
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(sf_dir, sql, digits)
    if list(scols) != list(dcols):
        return f"columns differ: {scols} vs {dcols}"
    cs, cd = Counter(srows), Counter(drows)
    if cs == cd:
        return None
    extra = list((cs - cd).elements())[:3]
    missing = list((cd - cs).elements())[:3]
    return f"rows differ: spark {len(srows)} vs duckdb {len(drows)}; only spark {extra}; only duckdb {missing}"
