"""Rolling returns, investor returns, retention, broken-down measures, load outcomes and SQL functions: their laws and plain versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.operators import investors
from fundlake.operators.rolling import rolling_returns
from fundlake.plans import entrypoints as jobs
from fundlake.plans import sql_functions
from fundlake.plans.warehouse import Warehouse
from fundlake.session import run_dir, written


def test_a_rolling_return_is_the_metric_of_that_date(spark):
    pick, start = np.random.default_rng(1), dt.date(2020, 1, 1)
    # A made-up series with gaps, one of them long enough to hide a start.
    days = [d for d in range(900) if d % 7 < 5 and pick.random() > 0.05 and not 200 < d < 260]
    navs = np.cumprod(1 + pick.normal(0, 0.01, len(days))) * 10
    series = spark.createDataFrame([("F", start + dt.timedelta(d), float(n)) for d, n in zip(days, navs)], "scheme_code string, date date, nav double")
    p = Params(history_gates=((1, 20), (2, 300)))
    found = {(r.date, r.years): r.cagr for r in rolling_returns(series, p).collect()}
    rows = [r for r in series.orderBy("date").collect()]
    want = {}
    for n, r in enumerate(rows, 1):
        for years, gate in p.history_gates:
            target = r.date.replace(year=r.date.year - years, day=min(r.date.day, 28) if r.date.month == 2 else r.date.day)
            near = [x for x in rows if abs((x.date - target).days) <= 30]
            begin = max((x for x in near if x.date <= target), key=lambda x: x.date, default=min(
                (x for x in near if x.date > target), key=lambda x: x.date, default=None))
            if n >= gate and begin:
                want[r.date, years] = ((r.nav / begin.nav) ** (1 / years) - 1) * 100
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)
    flat = rolling_returns(series.withColumn("nav", F.lit(3.0)), p)
    assert {r.cagr for r in flat.collect()} == {0.0}


@pytest.mark.parametrize("flows,rate", [
    ([(0, -100.0), (365, 110.0)], 0.1), ([(0, -100.0), (365, 50.0)], -0.5), ([(0, -100.0), (100, -5.0)], None),
    ([(0, -100.0), (0, 100.0)], 0.0), ([(0, -100.0), (0, 90.0)], None), ([(0, -1.0), (365, 20.0)], None),
    ([(0, -100.0), (365, 230.0), (730, -132.0)], 0.1), ([(0, -100.0), (365, 0.5)], None)])
def test_money_weighted_rate(flows, rate):
    days, money = np.array(flows).T
    found = investors.money_weighted_rate(days, money)
    assert found == (None if rate is None else pytest.approx(rate, abs=1e-9))
    assert investors.money_weighted_rate(days, money * 1000) == (None if found is None else pytest.approx(found, abs=1e-9))


def test_investor_returns_add_up(spark, tiny):
    rows = jobs.investor_returns(spark, tiny).collect()
    txns = Warehouse(spark, tiny).fact_transactions
    money = {r.investor_id: r for r in txns.groupBy("investor_id").agg(
        F.sum(F.when(F.col("transaction_type") != "Redemption", F.col("amount"))).alias("invested")).collect()}
    assert {r.investor_id: r.invested for r in rows} == {i: r.invested or Decimal(0) for i, r in money.items()}
    assert all(r.gain == r.market_value + r.redeemed - r.invested for r in rows)
    assert any(r.xirr_pct is not None for r in rows)


def test_retention_laws(spark, tiny):
    rows = jobs.sip_retention(spark, tiny)
    assert rows.where("month_no = 0 and retention_pct != 100").count() == 0
    starters = rows.where("month_no = 0").agg(F.sum("cohort_size")).first()[0]
    assert starters == jobs.investor_kpis(spark, tiny).first().investors_with_sip
    month = F.add_months("cohort_month", F.col("month_no"))
    paid = {r.month: r.amount for r in rows.groupBy(month.alias("month")).agg(F.sum("sip_amount").alias("amount")).collect()}
    trend = {r.month: r.sip_inflow or 0 for r in jobs.sip_trend(spark, tiny).collect()}
    assert all(paid.get(m, 0) == amount for m, amount in trend.items())


def test_every_dimension_adds_up_to_all(spark, tiny):
    rows = jobs.kpi_breakdown(spark, tiny)
    sums = rows.groupBy("dimension").agg(F.sum("aum").alias("aum"), F.sum("sip_inflow").alias("sip")).collect()
    assert len(sums) == 7 and len({(r.aum, r.sip) for r in sums}) == 1
    everything = rows.where("dimension = 'all'").first()
    assert everything.aum == jobs.investor_holdings(spark, tiny).agg(F.sum("value")).first()[0]
    assert everything.portfolio_volatility > 0


def test_categories_add_up_to_the_monthly_total(spark, tiny):
    total = lambda df: {r.as_of: r.s for r in df.groupBy("as_of").agg(F.sum("aum_inr").alias("s")).collect()}
    assert total(jobs.feed_category_aum(spark, tiny)) == total(jobs.monthly_aum(spark, tiny))


def test_every_input_row_has_one_outcome(spark, tiny):
    counts = {(r.table_name, r.outcome): r.row_count for r in jobs.load_audit(spark, tiny).collect()}
    w = Warehouse(spark, tiny)
    per_table = lambda name: sum(n for (t, _), n in counts.items() if t == name)
    assert per_table("fact_nav") == w.nav_input.count() and per_table("fact_transactions") == w.raw("fund_txns").count()
    assert counts["fact_nav", "loaded"] == w.fact_nav.count()
    assert counts["fact_transactions", "loaded"] == w.fact_transactions.count()
    rejected = {r.reason: r["count"] for r in w.rejected_transactions.groupBy("reason").count().collect()}
    assert {o: n for (t, o), n in counts.items() if t == "fact_transactions" and o != "loaded"} == rejected


def test_sql_functions_equal_the_jobs(spark, tiny):
    w = Warehouse(spark, tiny)
    sql_functions.register(spark, w)
    same = lambda a, b: a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert same(spark.sql("SELECT * FROM compute_aum()"), jobs.fund_aum(spark, tiny))
    day = dt.date(2023, 6, 30)
    assert same(spark.sql("SELECT * FROM compute_aum(DATE'2023-06-30')"), jobs.fund_aum(spark, tiny, day))
    category = jobs.top_funds_by_category(spark, tiny).first().sub_category
    top = jobs.top_funds_by_category(spark, tiny, category, "cagr_1y", 3)
    assert top.count() and same(spark.sql(f"SELECT * FROM top_funds_by_category('{category}', 'cagr_1y', 3)"), top)


def test_a_delivery_brings_metrics_to_those_of_a_full_computation(spark, tiny):
    from fundlake.plans.loads import StarStore
    from fundlake.plans.nightly import STATE_TABLE, changed_metrics

    root = run_dir(spark, "nightly")
    changes = jobs.nightly_metrics_update(spark, tiny, root)
    w = Warehouse(spark, tiny)
    full = w.fund_metrics.unionByName(w.feed_fund_metrics)
    store = StarStore(spark, root)
    assert changes.count() and changed_metrics(store.read(STATE_TABLE), full).count() == 0


def test_state_moved_on_day_by_day_equals_the_whole(spark):
    from fundlake.operators import metrics as m

    pick, start = np.random.default_rng(2), dt.date(2023, 1, 2)
    rows = [(f, start + dt.timedelta(d), float(n)) for f in ("^B", "F", "G")
            for d, n in enumerate(np.cumprod(1 + pick.normal(0, 0.01, 460)) * 50)]
    series = spark.createDataFrame(rows, "scheme_code string, date date, nav double")
    p = Params(benchmark="^B")
    bench = m.benchmark_returns(m.daily_returns(series), "^B")
    cut = [start + dt.timedelta(d) for d in (400, 401, 430, 460)]
    state = written(m.whole_state(m.enrich_series(series.where(F.col("date") < F.lit(cut[0])), bench)), "state")
    for low, high in zip(cut, cut[1:]):
        state = written(m.advanced_state(state, series.where((F.col("date") >= F.lit(low)) & (F.col("date") < F.lit(high))), bench), "state")
    made = m.metrics_from_state(state, series.where(F.col("date") > F.lit(cut[-1] - dt.timedelta(420))), p)
    want = m.fund_metrics(series, p).select(*made.columns)
    for a, b in zip(made.select(*want.columns).orderBy("scheme_code").collect(), want.orderBy("scheme_code").collect(), strict=True):
        assert a.asDict() == pytest.approx(b.asDict(), abs=2e-4)


def test_forecasts_hold_in_the_back_test(spark, small):
    larger = small.replace("sf0.01", "sf0.1")  # the smaller folder has too few funds to judge by
    rows = jobs.nav_forecast(spark, larger)
    ordered = F.expr("0 < lower_95 and lower_95 <= lower_80 and lower_80 <= nav_forecast and nav_forecast <= upper_80 and upper_80 <= upper_95")
    assert rows.where(~ordered).count() == 0
    navs = Warehouse(spark, larger).fact_nav_wide.select("scheme_code", "date", F.col("nav").cast("double").alias("nav"))
    tested = rows.where("actual_nav is not null")
    last = tested.join(navs, "scheme_code").where("date <= origin").groupBy("scheme_code", "origin", "horizon_days").agg(F.max_by("nav", "date").alias("last"))
    made = tested.join(last, ["scheme_code", "origin", "horizon_days"]).toPandas()
    assert made.scheme_code.nunique() >= 50
    error, plain = ((made[c] / made.actual_nav - 1).abs().median() for c in ("nav_forecast", "last"))
    inside = {n: made.actual_nav.between(made[f"lower_{n}"], made[f"upper_{n}"]).mean() for n in (80, 95)}
    assert error <= 1.25 * plain and 0.6 <= inside[80] <= 0.95 and inside[95] >= 0.8


def test_a_forecast_learns_only_from_the_past(spark):
    from fundlake.operators.forecast import fit_walks

    pick, start = np.random.default_rng(3), dt.date(2024, 1, 1)
    rows = [("F", start + dt.timedelta(d), float(n)) for d, n in enumerate(np.cumprod(1 + pick.normal(0, 0.01, 400)) * 50)]
    other = [(f, d, n * 3 if d > start + dt.timedelta(309) else n) for f, d, n in rows]
    fitted = [fit_walks(spark.createDataFrame(x, "scheme_code string, date date, nav double")).where("back_test").collect() for x in (rows, other)]
    assert fitted[0] == fitted[1] and len(fitted[0]) == 1 and fitted[0][0].n_rows == 310
