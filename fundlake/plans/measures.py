"""Dashboard measures: headline figures over the views and facts.

Each measure takes the tables it reads and optional ``group_by`` columns.
Measures that look outside the caller's filter (benchmark comparisons,
category ranks, month-over-month growth, running totals) are computed on
the whole input first; callers filter the result afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.money import rupee_label


def _one_row(spark: SparkSession, cols: list[Column]) -> DataFrame:
    """A one-row frame of scalar subqueries (each computed once, in parallel)."""
    return spark.range(1).select(*cols)


def aum_kpis(spark: SparkSession, aum: DataFrame, fact_sip: DataFrame) -> DataFrame:
    """Total AUM, its Indian-unit label, and funds with any units held."""
    total = F.coalesce(aum.agg(F.sum("aum_inr")).scalar(), F.lit(0)).cast("decimal(38,4)")
    active = fact_sip.agg(F.count_distinct(F.when(F.col("current_units_held") > 0,
                                                  F.col("scheme_code")))).scalar()
    return _one_row(spark, [total.alias("total_aum")]).select(
        "total_aum", rupee_label(F.col("total_aum")).alias("total_aum_formatted"),
        active.cast("long").alias("active_funds_count"))


def return_kpis(metrics: DataFrame, group_by=()) -> DataFrame:
    """Mean non-null 1, 3 and 5-year CAGR (per group)."""
    aggs = [F.avg(f"cagr_{y}y").alias(f"avg_cagr_{y}y") for y in (1, 3, 5)]
    return metrics.groupBy(*group_by).agg(*aggs)


def best_funds(metrics: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Base name of the best 5-year CAGR and of the best Sharpe; ties to the lowest fund key."""
    f = dim_fund.select("scheme_code", "fund_key",
                        F.coalesce("base_fund_name", "fund_name").alias("display"))
    j = metrics.select("scheme_code", "cagr_5y", "sharpe_ratio").join(f, "scheme_code", "inner")

    def best(metric):
        order = F.when(F.col(metric).isNotNull(), F.struct(F.col(metric), -F.col("fund_key")))
        return F.max_by("display", order), F.max_by(F.col(metric), order)

    n5, v5 = best("cagr_5y")
    ns, vs = best("sharpe_ratio")
    return j.agg(n5.alias("best_cagr_5y_fund"), v5.alias("best_cagr_5y"),
                 ns.alias("best_sharpe_fund"), vs.alias("best_sharpe"))


def return_vs_benchmark(metrics: DataFrame, benchmark: str) -> DataFrame:
    """Average 1-year CAGR minus the benchmark's (blank if the benchmark is ambiguous)."""
    is_b = F.col("scheme_code") == benchmark
    one = metrics.agg(
        F.avg("cagr_1y").alias("avg_cagr_1y"),
        F.count_distinct(F.when(is_b, F.col("cagr_1y"))).alias("__nb"),
        F.max(F.when(is_b, F.col("cagr_1y"))).alias("__b"))
    b = F.when(F.col("__nb") == 1, F.col("__b"))
    return one.select("avg_cagr_1y", b.alias("benchmark_cagr_1y"),
                      (F.col("avg_cagr_1y") - b).alias("excess"))


def risk_kpis(metrics: DataFrame, risk_free_pct: float, group_by=()) -> DataFrame:
    """Average volatility, worst drawdown, Rf, and mean Sharpe, Sortino, beta, alpha."""
    return metrics.groupBy(*group_by).agg(
        F.avg("std_dev_1y").alias("avg_volatility"), F.min("max_drawdown").alias("worst_drawdown"),
        F.lit(float(risk_free_pct)).alias("rf"), F.avg("sharpe_ratio").alias("avg_sharpe"),
        F.avg("sortino_ratio").alias("avg_sortino"), F.avg("beta").alias("avg_beta"),
        F.avg("alpha").alias("avg_alpha"))


def portfolio_volatility(aum: DataFrame, metrics: DataFrame) -> DataFrame:
    """AUM-weighted volatility; funds without a volatility stay in the denominator."""
    vol = metrics.select("scheme_code", "std_dev_1y")
    j = aum.select("scheme_code", "aum_inr").join(vol, "scheme_code", "left")
    a = F.col("aum_inr").cast("double")
    one = j.agg(F.sum(F.when(F.col("std_dev_1y").isNotNull(), a * F.col("std_dev_1y"))).alias("num"),
                F.sum(a).alias("den"))
    return one.select(F.try_divide(F.coalesce("num", F.lit(0.0)), F.when(F.col("den") != 0, F.col("den")))
                      .alias("portfolio_volatility"))


def risk_tier_distribution(risk: DataFrame) -> DataFrame:
    """Number of funds per risk tier present."""
    return risk.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("fund_count"))


def category_rank(metrics: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Dense rank of 3-year CAGR within each sub-category (before any caller filter).

    Each window covers one sub-category, bounded by the funds it lists.
    """
    f = dim_fund.where(F.col("sub_category").isNotNull()).select("scheme_code", "sub_category")
    m = metrics.where(F.col("cagr_3y").isNotNull()).select("scheme_code", "cagr_3y")
    j = m.join(f, "scheme_code", "inner")
    w = Window.partitionBy("sub_category").orderBy(F.col("cagr_3y").desc())
    return j.select("scheme_code", "sub_category", "cagr_3y",
                    F.dense_rank().over(w).cast("int").alias("rank_in_category"))


def investor_kpis(spark: SparkSession, dim_investor: DataFrame, fact_txn: DataFrame) -> DataFrame:
    """Investors, investors with a SIP, redemption rate and average investment."""
    t = F.col("transaction_type")
    total = dim_investor.agg(F.count(F.lit(1))).scalar()
    facts = fact_txn.agg(
        F.struct(F.count_distinct(F.when(t == "SIP", F.col("investor_id"))).alias("sip_inv"),
                 F.sum(F.when(t == "Redemption", F.col("amount"))).alias("red"),
                 F.sum("amount").alias("all"),
                 F.sum(F.when(t.isin("SIP", "Lumpsum"), F.col("amount"))).alias("inv"))).scalar()
    red, all_ = facts.getField("red").cast("double"), facts.getField("all").cast("double")
    rate = F.coalesce(F.try_divide(F.coalesce(red, F.lit(0.0)), F.when(all_ != 0, all_)), F.lit(0.0)) * 100
    avg_inv = F.try_divide(F.coalesce(facts.getField("inv"), F.lit(0)).cast("double"),
                           F.when(total > 0, total.cast("double")))
    return _one_row(spark, [total.cast("long").alias("total_investors"),
                            facts.getField("sip_inv").cast("long").alias("investors_with_sip"),
                            rate.alias("redemption_rate_pct"), avg_inv.alias("avg_investment_per_investor")])


def sip_trend(fact_txn: DataFrame) -> DataFrame:
    """Monthly SIP inflow, change from the previous calendar month, running invested amount.

    The month list covers gaps; the previous month is found by a range frame
    over a month index, not the previous row.  The windows run over the
    month list, one row per calendar month.
    """
    t = F.col("transaction_type")
    monthly = fact_txn.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum(F.when(t == "SIP", F.col("amount"))).alias("sip"),
        F.sum(F.when(t.isin("SIP", "Lumpsum"), F.col("amount"))).alias("inv"))
    bounds = fact_txn.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    months = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                                F.expr("interval 1 month"))).alias("month"))
    g = months.join(monthly, "month", "left")
    idx = (F.year("month") * 12 + F.month("month"))
    g = g.withColumn("__i", idx)
    prev = F.max("sip").over(Window.orderBy("__i").rangeBetween(-1, -1))
    run = Window.orderBy("__i").rowsBetween(Window.unboundedPreceding, 0)
    cur0 = F.coalesce(F.col("sip"), F.lit(0)).cast("double")
    growth = F.when(F.col("__p").isNotNull() & (F.col("__p") != 0),
                    (cur0 - F.col("__p").cast("double")) / F.col("__p").cast("double") * 100)
    return (g.withColumn("__p", prev)
            .select("month", F.col("sip").cast("decimal(38,2)").alias("sip_inflow"),
                    growth.alias("sip_growth_pct"),
                    F.coalesce(F.sum("inv").over(run), F.lit(0)).cast("decimal(38,2)").alias("cumulative_invested"))
            .orderBy("month"))
