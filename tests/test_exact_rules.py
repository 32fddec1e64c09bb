"""Rules whose edge cases decide a value: names, categories, money, null checks and metric gates."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.functions.money import rupee_label
from fundlake.functions.text import base_fund_name, category_parts
from fundlake.operators.cleaning import not_null_gate
from fundlake.operators.metrics import month_end_metrics
from fundlake.plans.views import _aum


def test_names_and_categories(spark):
    names = {"- Acme Fund - Direct Plan": "Acme Fund", "Acme Growth Fund - Regular Plan - IDCW": "Acme Growth Fund", "Mid-Cap Fund–growth": "Mid-Cap Fund",
             "Blue-Directed Fund -": "Blue-Directed Fund", "Plain": "Plain", "A - B -  Bonus": "A - B"}
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", base_fund_name(F.col("n")).alias("b")).collect()
    assert {r.n: r.b for r in rows} == names
    categories = {"Open(Debt - Gilt Fund)": ("Open", "Debt", "Gilt Fund"), "Closed (ELSS)": ("Closed", "Equity Scheme", "ELSS"),
                  "Closed(Multi-Asset)": ("Closed", "Other Scheme", "Multi-Asset"), "Plain": ("Plain", "Other Scheme", "Plain"), "X(A - B - C)": ("X", "A", "B - C")}
    rows = spark.createDataFrame([(n,) for n in categories], "n string").select("n", category_parts(F.col("n")).alias("c")).collect()
    assert {r.n: tuple(r.c) for r in rows} == categories


def test_money_is_rounded_once(spark):
    units = spark.createDataFrame([(Decimal("0.4995"), Decimal("0.0001")), (Decimal("12345678901234567890123.5000"), Decimal("2.0001"))],
                                  "u decimal(38,4), p decimal(18,4)")
    assert [r[0] for r in units.select(_aum(F.col("u"), F.col("p"))).collect()] == [Decimal("0.0000"), Decimal("24692592370359259237036.0124")]
    total = spark.createDataFrame([(Decimal("12349999.9999"),), (Decimal("12350000.0000"),), (Decimal("123499.9999"),), (Decimal("10.5"),)], "t decimal(38,4)")
    assert [r[0] for r in total.select(rupee_label(F.col("t"))).collect()] == ["₹1.23 Cr", "₹1.24 Cr", "₹1.23 L", "₹11"]


def test_null_check_runs_for_a_count(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", None)], "ticker string, nav double")
    with pytest.raises(Exception, match="null nav"):
        not_null_gate(rows, ("ticker", "nav")).count()
    assert not_null_gate(rows.where("ticker = 'a'"), ("ticker", "nav")).count() == 1


def test_metrics_after_the_benchmark_ended_and_with_a_sparse_last_year(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(1400)]
    price = lambda n, k: 100 * math.exp(n * 3e-4 + 0.01 * math.sin(n * k))
    rows = [("bench", d, price(n, 1.0)) for n, d in enumerate(days) if n < 1250]
    rows += [("full", d, price(n, 0.7)) for n, d in enumerate(days)]
    rows += [("sparse", d, price(n, 1.3)) for n, d in enumerate(days) if n < 1000 or n % 20 == 0]
    made = month_end_metrics(spark.createDataFrame(rows, "scheme_code string, date date, nav double"), Params(benchmark="bench"))
    last = {r.scheme_code: r for r in made.where(F.col("as_of") == made.agg(F.max("as_of")).first()[0]).collect()}
    assert last["full"].alpha is not None and last["full"].treynor_ratio is not None
    assert last["sparse"].sharpe_ratio is None and last["sparse"].treynor_ratio is None


def test_numbers_follow_the_order_in_every_range(spark):
    from fundlake.operators.keys import assign_keys, numbered

    rows = spark.range(5000).select((F.col("id") % 3).alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("code"))
    made = [(r.kind, r.code) for r in numbered(rows, ["kind", "code"], "n").orderBy("n").collect()]
    assert made == sorted(made) and len(made) == 5000
    first = assign_keys(rows.where("kind = 0"), "code", "n", None, "ranged")
    both = assign_keys(rows, "code", "n", first, "ranged")
    assert sorted(r.n for r in both.collect()) == list(range(1, 5001)) and first.exceptAll(both).count() == 0
    assert numbered(rows.where("false"), ["code"], "n").count() == 0
