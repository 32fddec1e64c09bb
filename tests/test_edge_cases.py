"""Hand-worked edge cases of the metrics, holdings, parsing and labelling rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.functions.dates import financial_quarter, financial_year
from fundlake.functions.text import base_fund_name, category_parts, option_type, plan_type, txn_type_canonical
from fundlake.operators import facts, metrics
from fundlake.operators.merge import column_upsert
from fundlake.plans import measures, views

P = Params(benchmark="^B")


def _series(spark, code, points):
    return spark.createDataFrame([(code, d, float(v)) for d, v in points],
                                 "scheme_code string, date date, nav double")


def _metrics(spark, series, as_of=None):
    p = P.with_(as_of=as_of) if as_of else P
    return {r["scheme_code"]: r.asDict() for r in metrics.fund_metrics(series, p).collect()}


def _days(start, n, step=1):
    return [start + dt.timedelta(days=i * step) for i in range(n)]


def test_lookback_prefers_the_earlier_side(spark):
    as_of = dt.date(2024, 6, 28)
    target = dt.date(2023, 6, 28)
    # Daily rows up to target - 30, a gap, then target + 1 onward: both sides are in tolerance.
    early = [(target - dt.timedelta(days=30 + i), 100.0) for i in range(250)]
    late = [(d, 150.0) for d in _days(target + dt.timedelta(days=1), (as_of - target).days)]
    m = _metrics(spark, _series(spark, "F", early + late + [(as_of, 200.0)]))["F"]
    assert m["return_1y"] == 100.0


@pytest.mark.parametrize("gap_after,expected", [(3, 200.0 / 150.0 * 100 - 100), (31, None)])
def test_lookback_forward_side_and_tolerance(spark, gap_after, expected):
    as_of = dt.date(2024, 6, 28)
    target = dt.date(2023, 6, 28)
    early = [(target - dt.timedelta(days=31 + i), 100.0) for i in range(250)]
    late = [(d, 150.0) for d in _days(target + dt.timedelta(days=gap_after), (as_of - target).days - gap_after)]
    m = _metrics(spark, _series(spark, "F", early + late + [(as_of, 200.0)]))["F"]
    if expected is None:
        assert m["return_1y"] is None
    else:
        assert m["return_1y"] == pytest.approx(round(expected, 4))


@pytest.mark.parametrize("rows,is_set", [(199, False), (200, True)])
def test_one_year_row_gate(spark, rows, is_set):
    as_of = dt.date(2024, 6, 28)
    pts = [(as_of - dt.timedelta(days=int(i * 366 / (rows - 1))), 100.0 + i) for i in range(rows)]
    m = _metrics(spark, _series(spark, "F", pts))["F"]
    assert (m["return_1y"] is not None) is is_set


def test_five_year_cagr(spark):
    start = dt.date(2019, 1, 1)
    pts = [(d, 100.0) for d in _days(start, 1100)] + [(dt.date(2024, 1, 1), 162.44)]
    m = _metrics(spark, _series(spark, "F", pts))["F"]
    assert m["return_5y"] == pytest.approx(62.44)
    assert m["cagr_5y"] == pytest.approx(10.19, abs=0.01)


@pytest.mark.parametrize("navs,expected", [([100, 90, 95], 0.0), ([100, 110, 88, 99], -20.0), ([100], None)])
def test_drawdown_never_peaks_on_the_first_row(spark, navs, expected):
    pts = list(zip(_days(dt.date(2024, 1, 1), len(navs)), navs))
    assert _metrics(spark, _series(spark, "F", pts))["F"]["max_drawdown"] == expected


@pytest.mark.parametrize("in_window,is_set", [(50, True), (49, False)])
def test_volatility_needs_fifty_window_returns(spark, in_window, is_set):
    as_of = dt.date(2024, 6, 28)
    old = [(as_of - dt.timedelta(days=400 + i), 100.0 + (i % 3)) for i in range(100)]
    # The first row inside the window has its previous row outside, so it gives no window return.
    recent = [(as_of - dt.timedelta(days=3 * i), 100.0 + (i % 5)) for i in range(in_window + 1)]
    m = _metrics(spark, _series(spark, "F", old + recent))["F"]
    assert (m["std_dev_1y"] is not None) is is_set


def test_sortino_null_without_negative_excess(spark):
    pts = list(zip(_days(dt.date(2024, 1, 1), 80), [100 * 1.01 ** i for i in range(80)]))
    m = _metrics(spark, _series(spark, "F", pts))["F"]
    assert m["sortino_ratio"] is None and m["sharpe_ratio"] is not None


@pytest.mark.parametrize("days,beta", [(101, 2.0), (100, None)])
def test_beta_needs_one_hundred_pairs(spark, days, beta):
    dates = _days(dt.date(2024, 1, 1), days)
    bench, fund = [100.0], [100.0]
    for i in range(1, days):
        r = 0.01 if i % 2 else -0.005
        bench.append(bench[-1] * (1 + r))
        fund.append(fund[-1] * (1 + 2 * r))
    s = _series(spark, "^B", zip(dates, bench)).unionByName(_series(spark, "F", zip(dates, fund)))
    m = _metrics(spark, s)
    assert m["F"]["beta"] == (pytest.approx(beta) if beta else None)
    if beta:
        assert m["^B"]["beta"] == pytest.approx(1.0)


def test_treynor_and_alpha_from_rounded_inputs(spark):
    m = spark.createDataFrame(
        [("F", dt.date(2024, 1, 1), -2.43, None, 10.19, 0.8938, 12.0), ("G", dt.date(2024, 1, 1), 5.0, None, None, 0.0, 12.0),
         ("H", dt.date(2024, 1, 1), -2.43, None, 10.19, 0.8938, None)],
        "scheme_code string, as_of date, cagr_1y double, cagr_3y double, cagr_5y double, beta double, std_dev_1y double")
    for c in ("return_1y", "return_3y", "return_5y", "max_drawdown", "sharpe_ratio", "sortino_ratio"):
        m = m.withColumn(c, F.lit(None).cast("double"))
    bench = spark.createDataFrame([(7.0, None, 8.94)], "cagr_1y double, cagr_3y double, cagr_5y double")
    out = {r["scheme_code"]: r for r in metrics.add_alpha_treynor(m, bench, P).collect()}
    assert out["F"]["treynor_ratio"] == pytest.approx(-9.9911, abs=1e-4)
    assert out["F"]["alpha"] == pytest.approx(1.5091, abs=1e-4)
    assert out["G"]["treynor_ratio"] is None
    assert out["H"]["treynor_ratio"] is None and out["H"]["alpha"] == out["F"]["alpha"]  # too few returns for a ratio


def _facts(spark, rows):
    return spark.createDataFrame(
        [("I", "S", d, t, 100.0 if t == "SIP" else 50.0, float(u)) for d, t, u in rows],
        "investor_id string, scheme_code string, transaction_date date, transaction_type string, "
        "amount double, units double").withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn(
        "units", F.col("units").cast("decimal(18,4)"))


def test_holdings_ignore_lumpsum_and_redemptions_without_sip(spark):
    rows = [(dt.date(2024, 1, 5), "SIP", 10), (dt.date(2024, 2, 5), "Redemption", 4),
            (dt.date(2024, 3, 5), "SIP", 10), (dt.date(2024, 3, 6), "Lumpsum", 50)]
    out = facts.fact_sip(_facts(spark, rows)).orderBy("month_start").collect()
    assert [(r["month_start"].month, float(r["current_units_held"])) for r in out] == [(1, 10.0), (3, 20.0)]


def test_holdings_floor_applies_to_output_only(spark):
    rows = [(dt.date(2024, 1, 5), "SIP", 10), (dt.date(2024, 1, 6), "Redemption", 15),
            (dt.date(2024, 2, 5), "SIP", 10)]
    out = facts.fact_sip(_facts(spark, rows)).orderBy("month_start").collect()
    assert [float(r["current_units_held"]) for r in out] == [0.0, 5.0]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("Acme Growth Fund - Regular Plan - IDCW", "Close Ended Schemes(ELSS)", " sip "),
         ("Beta Fund – Direct Plan – Dividend", "Open Ended Schemes(Equity Scheme - Large Cap Fund)", "LUMPSUM"),
         ("Gamma Fund", "Interval Fund", "switch")],
        "name string, cat string, t string")
    df = df.unionByName(spark.createDataFrame([("Delta Fund - Bonus", "X(Gilt)", None)], df.schema))
    c = category_parts(F.col("cat"))
    out = df.select(base_fund_name(F.col("name")).alias("b"), plan_type(F.col("name")).alias("p"),
                    option_type(F.col("name")).alias("o"), c.structure_type.alias("s"),
                    c.asset_class.alias("a"), c.sub_category.alias("sc"),
                    txn_type_canonical(F.col("t")).alias("t")).collect()
    assert tuple(out[0]) == ("Acme Growth Fund", "Regular", "Growth", "Close Ended Schemes", "Equity Scheme",
                             "ELSS", "SIP")
    assert tuple(out[1]) == ("Beta Fund", "Direct", "IDCW", "Open Ended Schemes", "Equity Scheme",
                             "Large Cap Fund", "Lumpsum")
    assert tuple(out[2]) == ("Gamma Fund", None, None, "Interval Fund", "Other Scheme", "Interval Fund",
                             "Unknown")
    assert tuple(out[3])[3:] == ("X", "Debt Scheme", "Gilt", "Unknown")


def test_fiscal_labels(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 31),), (dt.date(2026, 4, 1),)], "d date")
    out = df.select(financial_year(F.col("d")), financial_quarter(F.col("d"))).collect()
    assert [tuple(r) for r in out] == [("FY2025-26", "Q4FY26"), ("FY2026-27", "Q1FY27")]


def test_risk_tier_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in (4.9, 5.0, 10.0, 18.0, 30.0)], "v double")
    out = [r[0] for r in df.select(views.tier(F.col("v"), views.RISK_TIERS, views.TOP_TIER)).collect()]
    assert out == ["Very Low", "Low", "Medium", "High", "Very High"]


def test_column_upsert_lets_null_overwrite(spark):
    stored = spark.createDataFrame([("F", 1.0, 5.0)], "scheme_code string, beta double, alpha double")
    incoming = spark.createDataFrame([("F", None)], "scheme_code string, beta double")
    (row,) = column_upsert(stored, incoming, ["scheme_code"], ["beta"]).collect()
    assert row["beta"] is None and row["alpha"] == 5.0


def test_sip_growth_uses_the_previous_calendar_month(spark):
    rows = [(dt.date(2024, 1, 5), "SIP", 1), (dt.date(2024, 3, 5), "SIP", 1)]
    out = {r["month"].month: r for r in measures.sip_trend(_facts(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[2]["sip_inflow"] is None and out[3]["sip_growth_pct"] is None
    assert out[2]["sip_growth_pct"] == pytest.approx(-100.0)
