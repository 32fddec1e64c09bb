"""Month-end metrics equal a brute-force recomputation at every month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS, Params
from fundlake.operators import metrics
from fundlake.operators.joins import benchmark_returns, daily_returns


def _brute_force(series, p: Params):
    """Copy every row to every month end on or after it and aggregate once per month end."""
    bench = series.where(F.col("scheme_code") == p.benchmark)
    bench_ret = benchmark_returns(daily_returns(bench), p.benchmark)

    def at_month_ends(s):
        enriched = metrics.enrich_series(s, bench_ret)
        last = s.agg(F.max("date")).scalar()
        months = F.sequence(F.trunc("date", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
        rows = enriched.select("*", F.explode(months).alias("m")).withColumn("as_of", F.last_day("m"))
        agg = rows.groupBy("scheme_code", "as_of").agg(*metrics.metric_aggregates(p))
        return metrics.finish_metrics(agg, p)

    m = at_month_ends(series)
    return metrics.add_alpha_treynor(m, m.where(F.col("scheme_code") == p.benchmark), p, join_on=["as_of"])


def _series(spark):
    # Made-up NAVs: a benchmark and two funds with gaps, a zero-length month and a late start.
    rows = []
    start = dt.date(2019, 1, 1)
    for i in range(1500):
        d = start + dt.timedelta(days=i)
        if d.weekday() >= 5:
            continue
        b = 100 * (1.0003 ** i) * (1 + 0.01 * ((i * 7) % 11 - 5) / 5)
        rows.append(("^BENCH", d, round(b, 4)))
        if not (200 <= i < 260):
            rows.append(("F1", d, round(50 * (1.0002 ** i) * (1 + 0.02 * ((i * 3) % 7 - 3) / 3), 4)))
        if i >= 700:
            rows.append(("F2", d, round(10 + 0.01 * i + ((i * 5) % 13) * 0.05, 4)))
    return spark.createDataFrame(rows, "scheme_code string, date date, nav double")


def test_month_end_metrics_match_brute_force(spark):
    p = Params(benchmark="^BENCH")
    series = _series(spark)
    fast = metrics.month_end_metrics(series, p).collect()
    slow = _brute_force(series, p).collect()
    def key(r):
        return r["scheme_code"], r["as_of"]
    fast_rows = {key(r): r for r in fast}
    slow_rows = {key(r): r for r in slow}
    assert fast_rows.keys() == slow_rows.keys()
    for k, s in slow_rows.items():
        f = fast_rows[k]
        for c in METRIC_COLUMNS:
            if s[c] is None or f[c] is None:
                assert s[c] == f[c], (k, c, s[c], f[c])
            else:
                assert abs(s[c] - f[c]) <= 1e-4 + 1e-9 * abs(s[c]), (k, c, s[c], f[c])
    assert any(r["cagr_3y"] is not None for r in fast)
    assert any(r["beta"] is not None for r in fast)
