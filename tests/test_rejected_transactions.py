"""Every landed transaction is either loaded once per hash or rejected with its first failing rule."""

from __future__ import annotations

import duckdb

from fundlake.oracle import oracle_queries
from fundlake.plans import entrypoints as jobs

from .sql_compare import LANDED


def test_loaded_plus_rejected_is_landed(spark, small):
    landed = spark.read.parquet(f"{small}/fund_txns.parquet").count()
    loaded = jobs.fact_transactions(spark, small).count()
    rejected = jobs.rejected_transactions(spark, small)
    assert loaded + rejected.count() == landed


def test_reason_counts(spark, small):
    q = oracle_queries()
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    con.execute(f"CREATE VIEW ft AS {q['fact_transactions']}")
    con.execute(f"CREATE VIEW df AS {q['dim_fund']}")
    # The first failing rule of each landed row, computed row by row in SQL.
    expected = dict(con.sql("""
        WITH t AS (
            SELECT trim(investor_id, E' \\t\\n\\x0B\\f\\r') AS i, trim(scheme_code, E' \\t\\n\\x0B\\f\\r') AS s,
                   coalesce(try_strptime(trim(transaction_date, E' \\t\\n\\x0B\\f\\r'), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(transaction_date, E' \\t\\n\\x0B\\f\\r'), '%Y-%m-%d')) AS d,
                   CASE WHEN regexp_matches(trim(amount, E' \\t\\n\\x0B\\f\\r'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                        THEN TRY_CAST(trim(amount, E' \\t\\n\\x0B\\f\\r') AS DOUBLE) END AS a,
                   upper(trim(transaction_type, E' \\t\\n\\x0B\\f\\r')) AS ty
            FROM fund_txns
        ), r AS (
            SELECT CASE WHEN i IS NULL OR i = '' OR s IS NULL OR s = '' OR d IS NULL OR a IS NULL THEN 'missing_field'
                        WHEN a <= 0 THEN 'non_positive_amount'
                        WHEN ty IS NULL OR ty NOT IN ('SIP', 'LUMPSUM', 'REDEMPTION') THEN 'unknown_type'
                        WHEN CAST(d AS DATE) NOT BETWEEN DATE '2015-01-01' AND DATE '2026-12-31' THEN 'date_outside_calendar'
                        WHEN s NOT IN (SELECT scheme_code FROM df) THEN 'unknown_fund'
                        ELSE 'valid' END AS reason
            FROM t
        )
        SELECT reason, count(*) FROM r GROUP BY reason""").fetchall())
    valid = expected.pop("valid")
    expected["duplicate"] = valid - con.sql("SELECT count(*) FROM ft").fetchall()[0][0]
    got = {r["reason"]: r["count"] for r in jobs.rejected_transactions(spark, small).groupBy("reason").count().collect()}
    assert got == {k: v for k, v in expected.items() if v}
