"""Warehouse rule checks: declared constraints and plausible metric ranges.

Both checks count or flag; neither stops a load.  Each rule is one
conditional count inside a single aggregate per table, and each foreign key
is one anti join against the parent's distinct keys, so the checks are
single passes whose results are a handful of rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.config import FUND_SOURCES, INVESTOR_SEGMENTS, METRIC_COLUMNS, RISK_PROFILES, TXN_TYPES
from fundlake.functions.dates import date_key
from fundlake.operators.quality import fk_violations, key_violations, rule_counts, union_all

log = logging.getLogger("fundlake.checks")


def _outside(c: str, allowed) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, violations, passed)`` for every declared warehouse rule."""
    t = tables
    parts = [
        key_violations(t["dim_date"], "dim_date", ["date_key"]),
        key_violations(t["dim_date"], "dim_date", ["full_date"]),
        rule_counts(t["dim_date"], "dim_date", {
            "check(day_of_week 1..7)": ~F.col("day_of_week").between(1, 7),
            "check(month_num 1..12)": ~F.col("month_num").between(1, 12),
            "check(quarter 1..4)": ~F.col("quarter").between(1, 4)}),
        key_violations(t["dim_amc"], "dim_amc", ["amc_key"]),
        key_violations(t["dim_amc"], "dim_amc", ["amc_name"]),
        key_violations(t["dim_category"], "dim_category", ["category_key"]),
        key_violations(t["dim_category"], "dim_category", ["raw_category"]),
        rule_counts(t["dim_category"], "dim_category", {
            "not_null(structure_type)": F.col("structure_type").isNull(),
            "not_null(asset_class)": F.col("asset_class").isNull(),
            "not_null(sub_category)": F.col("sub_category").isNull()}),
        key_violations(t["dim_fund"], "dim_fund", ["fund_key"]),
        key_violations(t["dim_fund"], "dim_fund", ["scheme_code"]),
        rule_counts(t["dim_fund"], "dim_fund", {
            "not_null(fund_name)": F.col("fund_name").isNull(),
            "check(source)": F.col("source").isNull() | _outside("source", FUND_SOURCES),
            "not_null(is_active)": F.col("is_active").isNull()}),
        fk_violations(t["dim_fund"], t["dim_amc"], "dim_fund", "amc_name"),
        key_violations(t["dim_investor"], "dim_investor", ["investor_key"]),
        key_violations(t["dim_investor"], "dim_investor", ["investor_id"]),
        rule_counts(t["dim_investor"], "dim_investor", {
            "check(risk_profile)": _outside("risk_profile", RISK_PROFILES),
            "check(investor_segment)": _outside("investor_segment", INVESTOR_SEGMENTS),
            "not_null(kyc_status)": F.col("kyc_status").isNull()}),
        key_violations(t["fact_nav"], "fact_nav", ["scheme_code", "date_key"], large=True),
        rule_counts(t["fact_nav"], "fact_nav", {
            "check(nav > 0)": F.col("nav").isNull() | (F.col("nav") <= 0),
            "check(source)": F.col("source").isNull() | _outside("source", FUND_SOURCES)}),
        fk_violations(t["fact_nav"], t["dim_fund"], "fact_nav", "scheme_code"),
        fk_violations(t["fact_nav"], t["dim_date"], "fact_nav", "date_key"),
        key_violations(t["fact_transactions"], "fact_transactions", ["transaction_hash"], large=True),
        rule_counts(t["fact_transactions"], "fact_transactions", {
            "check(amount > 0)": F.col("amount").isNull() | (F.col("amount") <= 0),
            "check(transaction_type)": F.col("transaction_type").isNull()
            | _outside("transaction_type", TXN_TYPES),
            "length(transaction_hash) = 64": F.length("transaction_hash") != 64}),
        fk_violations(t["fact_transactions"], t["dim_fund"], "fact_transactions", "scheme_code"),
        fk_violations(t["fact_transactions"], t["dim_investor"], "fact_transactions", "investor_id"),
        fk_violations(t["fact_transactions"].select(date_key(F.col("transaction_date")).alias("date_key")),
                      t["dim_date"], "fact_transactions", "date_key"),
        key_violations(t["fact_sip"], "fact_sip", ["investor_id", "scheme_code", "month_start"], large=True),
        rule_counts(t["fact_sip"], "fact_sip", {
            "check(month_start is month start)": F.col("month_start") != F.trunc("month_start", "month"),
            "check(current_units_held >= 0)": F.col("current_units_held") < 0}),
        fk_violations(t["fact_sip"], t["dim_fund"], "fact_sip", "scheme_code"),
        fk_violations(t["fact_sip"], t["dim_investor"], "fact_sip", "investor_id"),
        key_violations(t["fact_returns"], "fact_returns", ["scheme_code", "as_of"]),
        fk_violations(t["fact_returns"], t["dim_fund"], "fact_returns", "scheme_code"),
    ]
    out = union_all(parts)
    return out.select("table_name", "rule", "violations", (F.col("violations") == 0).alias("passed"))


# Plausible ranges: (scheme code or None for every fund, metric, lower, upper).
# The broad-market index is checked against the ranges a large-cap index
# shows over five years; every fund's drawdown must be at most zero.
DEFAULT_BOUNDS = (
    ("^NIDX50", "cagr_5y", 8.0, 14.0),
    ("^NIDX50", "std_dev_1y", 8.0, 20.0),
    ("^NIDX50", "beta", 0.85, 1.05),
    (None, "max_drawdown", None, 0.0),
    (None, "std_dev_1y", 0.0, None),
)


def metric_bounds(spark: SparkSession, metrics: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """``(scheme_code, as_of, metric, value, lower_bound, upper_bound, status)`` per applicable rule.

    status is 'passed', 'warning' (out of range; logged, never raised) or
    'skipped' (metric null).  The rule table is a few rows, so it is
    broadcast; the metrics are unpivoted once.
    """
    rules = spark.createDataFrame(
        list(bounds), "rule_code string, metric string, lower_bound double, upper_bound double")
    long = metrics.select("scheme_code", "as_of", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_COLUMNS
    ])).alias("x")).select("scheme_code", "as_of", "x.metric", "x.value")
    j = long.join(F.broadcast(rules), "metric").where(
        F.col("rule_code").isNull() | (F.col("rule_code") == F.col("scheme_code")))
    low = F.col("lower_bound").isNotNull() & (F.col("value") < F.col("lower_bound"))
    high = F.col("upper_bound").isNotNull() & (F.col("value") > F.col("upper_bound"))
    status = (F.when(F.col("value").isNull(), F.lit("skipped"))
              .when(low | high, F.lit("warning")).otherwise(F.lit("passed")))
    return j.select("scheme_code", "as_of", "metric", "value", "lower_bound", "upper_bound",
                    status.alias("status"))
