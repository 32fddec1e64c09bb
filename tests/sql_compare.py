"""Compare a Spark job's rows with its reference SQL run in DuckDB over the same landed tables."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

LANDED = ("feed_lines", "feed_nav", "quote_tickers", "price_quotes", "investor_attrs", "fund_txns")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c[0] for c in rel.description]
    return cols, rel.fetchall()


def differences(spark_df, sql: str, root: str):
    """(columns equal, rows only in Spark, rows only in DuckDB) as multisets of normalised rows."""
    cols, rows = duck_rows(sql, root)
    s = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    d = Counter(tuple(_norm(x) for x in r) for r in rows)
    return cols == spark_df.columns, list((s - d).elements()), list((d - s).elements())
