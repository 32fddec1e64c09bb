"""Facts of many transactions: what is shuffled, kept in memory and written again."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from fundlake.operators import churn, facts
from fundlake.operators.investors import kpi_breakdown
from fundlake.operators.quality import key_violations
from fundlake.operators.tax_lots import capital_gains
from fundlake.plans import views
from fundlake.plans.loads import StarStore
from fundlake.session import run_dir

SCHEMA = "investor_id string, scheme_code string, transaction_date date, transaction_type string, amount decimal(18,2), units decimal(18,4)"


def transactions(spark, *rows):
    """Transactions made up for the test, of ten units each."""
    typed = spark.createDataFrame([(i, f, day, kind) for i, f, day, kind in rows], "investor_id string, scheme_code string, transaction_date date, transaction_type string")
    return typed.selectExpr("*", "100 amount", "10 units").to(spark.createDataFrame([], SCHEMA).schema)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def payments(spark):
    return transactions(spark, *[(i, "f", dt.date(2024, m, 5), "SIP") for i in "ab" for m in (1, 2, 3)], ("a", "f", dt.date(2024, 3, 9), "Redemption"))


def test_monthly_sips_and_holdings_take_one_shuffle(spark, payments):
    sips = facts.fact_sip(payments)
    assert shuffles(sips) == shuffles(views.latest_holdings(sips, F.lit(dt.date(2024, 3, 1)))) == 1


def test_hashes_of_tax_lots_are_made_after_the_shuffle(spark, payments):
    made = capital_gains(payments)
    want = capital_gains(facts.with_hash(payments))
    assert made.count() == 1 and made.collect() == want.collect() and len(made.first().sale_hash) == 64


def test_hashes_of_tax_lots_are_not_carried_along(spark, payments):
    assert "named_struct(transaction_hash" not in capital_gains(payments)._jdf.queryExecution().optimizedPlan().toString()


def test_month_end_assets_read_the_holdings_once(spark, payments):
    navs = spark.createDataFrame([("f", dt.date(2023, 12, 1), 2.0), ("f", dt.date(2024, 3, 2), 3.0)], "scheme_code string, date date, nav double")
    found = views.monthly_aum(facts.fact_sip(payments), navs)
    assert "investor_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.as_of.month, int(r.total_units), int(r.nav_price)) for r in found.orderBy("as_of").collect()] == [(1, 20, 2), (2, 40, 2), (3, 50, 3)]


def test_a_new_payment_rewrites_only_its_own_and_later_months(spark, payments):
    store = StarStore(spark, run_dir(spark, "sips"))
    files = lambda: {r.part: r.file for r in spark.read.parquet(f"{store.root}/fact_sip").groupBy("part").agg(F.max("_metadata.file_name").alias("file")).collect()}
    store.load_sip(payments)
    before, new = files(), transactions(spark, ("a", "f", dt.date(2024, 2, 20), "SIP"))
    both = payments.unionByName(new)
    stored = store.load_sip(both, new)
    assert {part for part, file in files().items() if file == before[part]} == {202401}
    want = facts.fact_sip(both).select(*stored.columns)
    assert stored.exceptAll(want).count() == 0 and stored.count() == want.count() == 6


def test_rows_are_parted_by_copies_however_many_marks_repeat(spark):
    rows = spark.range(3000).select("id", F.xxhash64(F.when(F.col("id") < 2000, F.col("id") % 1000).otherwise(F.col("id"))).alias("__mark"))
    shared = facts.shared_marks(rows)
    maybe, single = (facts.by_copies(rows, shared, copies) for copies in (True, False))
    assert maybe.where("id < 2000").count() == 2000 and single.where("id < 2000").count() == 0
    assert maybe.count() + single.count() == 3000 and single.count() > 900


def test_large_tables_have_the_same_key_violations(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", 2), ("b", None), ("b", None), (None, None)], "x string, y int")
    for keys in (["x"], ["x", "y"]):
        found = key_violations(rows, "t", keys, large=True).collect()
        assert found == key_violations(rows, "t", keys).collect() and found[0].violations > 0


def test_features_of_payers_take_two_shuffles(spark, payments):
    late = transactions(spark, ("c", "f", dt.date(2023, 1, 5), "SIP"), ("c", "f", dt.date(2024, 3, 5), "SIP"), ("c", "g", dt.date(2024, 3, 6), "SIP"))
    found = churn.payers_at(churn.monthly_payments(payments.unionByName(late)), [dt.date(2024, 4, 1), dt.date(2024, 2, 1)])
    assert shuffles(found) == 2
    rows = {(r.origin.month, r.investor_id): (r.churned, r.one_fund, r.paid_months, round(math.exp(r.log_tenure)), r.redeemed) for r in found.collect()}
    assert rows == {(4, "a"): (True, 1, 3, 3, 1), (4, "b"): (True, 1, 3, 3, 0), (4, "c"): (True, 0, 1, 15, 0), (2, "a"): (False, 1, 1, 1, 0), (2, "b"): (False, 1, 1, 1, 0)}


def test_breakdowns_never_gather_pairs_of_investor_and_fund(spark, payments):
    more = payments.unionByName(transactions(spark, ("a", "g", dt.date(2024, 1, 5), "Lumpsum"), ("c", "h", dt.date(2024, 1, 5), "SIP")))
    held = spark.createDataFrame([("a", "f", 20), ("b", "f", 60), ("c", "h", None)], "investor_id string, scheme_code string, value int").withColumn("value", F.col("value").cast("decimal(38,8)"))
    labels = spark.createDataFrame([("f", "X", None), ("g", "X", None)], "scheme_code string, amc_name string, raw_category string")
    people = spark.createDataFrame([("a", "s", "low", "K"), ("b", None, "low", "K")], "investor_id string, investor_segment string, risk_profile string, state string")
    metrics = spark.createDataFrame([("f", 5.0)], "scheme_code string, std_dev_1y double")
    found = kpi_breakdown(more, held, labels, people, metrics)
    assert not re.search(r"hashpartitioning\(investor_id#\d+, scheme_code#", found._jdf.queryExecution().executedPlan().toString())
    rows = {(r.dimension, r.value): (r.investors, int(r.aum), int(r.sip_inflow), r.portfolio_volatility) for r in found.collect()}
    everything = (3, 80, 700, 5.0)
    assert rows == {("all", None): everything, ("asset_class", None): everything, ("sub_category", None): everything,
                    ("amc_name", "X"): (2, 80, 600, 5.0), ("amc_name", None): (1, 0, 100, None),
                    ("investor_segment", "s"): (1, 20, 300, 5.0), ("investor_segment", None): (2, 60, 400, 5.0),
                    ("risk_profile", "low"): (2, 80, 600, 5.0), ("risk_profile", None): (1, 0, 100, None),
                    ("state", "K"): (2, 80, 600, 5.0), ("state", None): (1, 0, 100, None)}
