"""Serving views, table functions and reports over the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS, RISK_PROFILES
from fundlake.functions.text import category_parts
from fundlake.operators.joins import latest_on_or_before
from fundlake.session import written

# Volatility tiers: (upper bound, exclusive) -> label; at or above the last bound: Very High.
RISK_TIERS = ((5, "Very Low"), (10, "Low"), (18, "Medium"), (30, "High"))
TOP_TIER = "Very High"
# Five-year CAGR tiers of the leaderboard.
CAGR_TIERS = ((10, "Low"), (18, "Medium"))
CAGR_TOP_TIER = "High"

PERFORMANCE_COLUMNS = ("scheme_code", "fund_name", "base_fund_name", "plan_type", "option_type", "source",
                       "is_benchmark", "amc_name", "amc_short_name", "structure_type", "asset_class",
                       "sub_category", "as_of") + METRIC_COLUMNS


def tier(c: Column, tiers, top: str) -> Column:
    expr = None
    for bound, label in tiers:
        cond = c < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def fund_performance(metrics: DataFrame, dim_fund: DataFrame, dim_amc: DataFrame,
                     dim_category: DataFrame) -> DataFrame:
    """Metrics rows with a 1-year CAGR or volatility, with fund, house and category context."""
    m = metrics.where(F.col("cagr_1y").isNotNull() | F.col("std_dev_1y").isNotNull())
    f = dim_fund.select("scheme_code", "fund_name", "base_fund_name", "plan_type", "option_type", "source",
                        "is_benchmark", "amc_name", "raw_category")
    out = (m.join(f, "scheme_code", "inner")
           .join(dim_amc.select("amc_name", "amc_short_name"), "amc_name", "left")
           .join(dim_category.select("raw_category", "structure_type", "asset_class", "sub_category"),
                 "raw_category", "left"))
    return out.select(*PERFORMANCE_COLUMNS)


def investor_segmentation(dim_investor: DataFrame, fact_txn: DataFrame) -> DataFrame:
    """Per investor: invested, redeemed, net, funds traded and counts; zeros when inactive.

    Transactions are aggregated per investor before the join, so a very
    active investor is reduced map-side and the join sees one row each.
    """
    t = F.col("transaction_type")
    zero = F.lit(0).cast("decimal(18,2)")
    agg = fact_txn.groupBy("investor_id").agg(
        F.sum(F.when(t.isin("SIP", "Lumpsum"), F.col("amount")).otherwise(zero)).alias("inv"),
        F.sum(F.when(t == "Redemption", F.col("amount")).otherwise(zero)).alias("red"),
        F.count_distinct("scheme_code").alias("funds"),
        F.count_if(t == "SIP").alias("sips"), F.count_if(t == "Lumpsum").alias("lumps"),
        F.count_if(t == "Redemption").alias("reds"), F.count(F.lit(1)).alias("n"))
    d = dim_investor.select("investor_id", "age_group", "city", "state", "risk_profile", "investor_segment")
    j = d.join(agg, "investor_id", "left")
    dec = "decimal(38,2)"
    inv = F.coalesce("inv", F.lit(0)).cast(dec)
    red = F.coalesce("red", F.lit(0)).cast(dec)
    return j.select(
        "investor_id", "age_group", "city", "state", "risk_profile", "investor_segment",
        inv.alias("total_invested"), red.alias("total_redeemed"), (inv - red).cast(dec).alias("net_invested"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(a) for c, a in (
            ("funds", "active_funds"), ("sips", "sip_count"), ("lumps", "lumpsum_count"),
            ("reds", "redemption_count"), ("n", "total_txn_count"))])


def risk_summary(metrics: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Funds with a volatility, their risk metrics and a five-level risk tier."""
    m = metrics.where(F.col("std_dev_1y").isNotNull())
    f = dim_fund.select("scheme_code", "fund_name", "amc_name", "sub_category")
    return m.join(f, "scheme_code", "inner").select(
        "scheme_code", "fund_name", "amc_name", "sub_category", "as_of", "std_dev_1y", "max_drawdown",
        "sharpe_ratio", "sortino_ratio", "beta", "alpha",
        tier(F.col("std_dev_1y"), RISK_TIERS, TOP_TIER).alias("risk_tier"))


def latest_nav_price(fact_nav: DataFrame, as_of: Column) -> DataFrame:
    """Each fund's NAV on its latest date on or before ``as_of``, however old."""
    latest = latest_on_or_before(fact_nav.select("scheme_code", "date", "nav"), ["scheme_code"], "date", as_of)
    return latest.select("scheme_code", F.col("nav").cast("decimal(18,4)").alias("nav_price"))


def latest_holdings(fact_sip: DataFrame, as_of: Column) -> DataFrame:
    """Each investor's latest SIP-fact row per fund on or before ``as_of``."""
    return latest_on_or_before(
        fact_sip.select("investor_id", "scheme_code", "month_start", "current_units_held"),
        ["investor_id", "scheme_code"], "month_start", as_of)


def _aum(total_units: Column, nav_price: Column) -> Column:
    # Whole units times the price has four decimals, so only the product of the rest is rounded.
    whole = F.floor(total_units)
    rest = (total_units - whole).cast("decimal(4,4)")
    return (whole * nav_price + F.round(rest * nav_price, 4).cast("decimal(22,4)")).cast("decimal(38,4)")


def fund_aum(fact_sip: DataFrame, fact_nav: DataFrame, dim_fund: DataFrame, as_of: Column) -> DataFrame:
    """Units held across investors times the latest NAV per fund, largest first."""
    held = latest_holdings(fact_sip, as_of)
    units = held.groupBy("scheme_code").agg(
        F.sum("current_units_held").cast("decimal(38,4)").alias("total_units"))
    nav = latest_nav_price(fact_nav, as_of)
    f = dim_fund.select("scheme_code", "fund_name", "amc_name")
    out = (units.where(F.col("total_units") > 0).join(nav, "scheme_code", "inner")
           .join(f, "scheme_code", "left"))
    return out.select("scheme_code", "fund_name", "amc_name", "total_units", "nav_price",
                      _aum(F.col("total_units"), F.col("nav_price")).alias("aum_inr")
                      ).orderBy(F.col("aum_inr").desc(), F.col("scheme_code"))


def investor_holdings(fact_sip: DataFrame, fact_nav: DataFrame, as_of: Column) -> DataFrame:
    """Each investor's latest units per fund and their value at the fund's latest NAV."""
    held = latest_holdings(fact_sip, as_of)
    nav = latest_nav_price(fact_nav, as_of)
    j = held.join(nav, "scheme_code", "left")
    units = F.col("current_units_held").cast("decimal(18,4)")
    return j.select("investor_id", "scheme_code", "month_start", units.alias("units"), "nav_price",
                    (units * F.col("nav_price")).cast("decimal(38,8)").alias("value"))


def month_starts(first: Column, last: Column) -> Column:
    """Array of month-start dates from the month of ``first`` to the month of ``last``.

    Take ``last_day`` of each exploded element for month ends; stepping from
    month starts avoids the day clamping of stepping from month ends.
    """
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))


def monthly_aum(fact_sip: DataFrame, fact_nav: DataFrame) -> DataFrame:
    """AUM per fund at every month end from the first SIP month to the last NAV month.

    Instead of re-reading every holding at every month end, each SIP-fact
    row contributes the change in that investor's holding; per fund and
    month the changes are summed (map-side) and a running sum over the
    fund's months gives units held.  NAVs are carried forward the same way.
    Every window covers one fund's months only.  The summed changes are written,
    as both the reporting range and the units follow from them.
    """
    pair = Window.partitionBy("investor_id", "scheme_code").orderBy("month_start")
    units = F.col("current_units_held")
    delta = units - F.coalesce(F.lag(units).over(pair), F.lit(0).cast("decimal(18,4)"))
    changes = (fact_sip.select("scheme_code", F.last_day("month_start").alias("as_of"), delta.alias("d"))
               .groupBy("scheme_code", "as_of").agg(F.sum("d").alias("d")))
    changes = written(changes, "holding-changes")
    nav_m = (fact_nav.select("scheme_code", "date", "nav").groupBy(
        "scheme_code", F.last_day("date").alias("as_of"))
        .agg(F.max_by("nav", "date").alias("nav_m")))
    lo = changes.agg(F.trunc(F.min("as_of"), "month")).scalar()
    hi = fact_nav.agg(F.max("date")).scalar()
    funds = changes.select("scheme_code").union(nav_m.select("scheme_code")).distinct()
    # Each fund expands to the month ends of the reporting range (bounded by months).
    grid = (funds.select("scheme_code", F.explode(month_starts(lo, hi)).alias("m"))
            .select("scheme_code", F.last_day("m").alias("as_of")))
    g = grid.join(changes, ["scheme_code", "as_of"], "left").join(nav_m, ["scheme_code", "as_of"], "left")
    run = Window.partitionBy("scheme_code").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("scheme_code", "as_of",
                 F.sum(F.coalesce("d", F.lit(0))).over(run).cast("decimal(38,4)").alias("total_units"),
                 F.last("nav_m", ignorenulls=True).over(run).cast("decimal(18,4)").alias("nav_price"))
    # NAVs dated before the grid's first month still count as "latest on or before".
    early = (fact_nav.select("scheme_code", "date", "nav")
             .where(F.col("date") < lo)
             .groupBy("scheme_code").agg(F.max_by("nav", "date").cast("decimal(18,4)").alias("nav0")))
    g = g.join(early, "scheme_code", "left").withColumn("nav_price", F.coalesce("nav_price", "nav0"))
    out = g.where((F.col("total_units") > 0) & F.col("nav_price").isNotNull())
    return out.select("as_of", "scheme_code", "total_units", "nav_price",
                      _aum(F.col("total_units"), F.col("nav_price")).alias("aum_inr"))


def feed_category_aum(monthly: DataFrame, labels: DataFrame) -> DataFrame:
    """Month-end AUM of the feed schemes by category; schemes without any category form a group of nulls.

    ``labels`` holds every feed scheme with its latest category, which counts for all months.
    """
    category = category_parts(F.col("raw_category"))
    known = F.col("raw_category").isNotNull()
    schemes = labels.select("scheme_code", *[F.when(known, part).alias(name) for name, part in (
        ("structure_type", category.structure_type), ("asset_class", category.asset_class), ("sub_category", category.sub_category))])
    return monthly.join(schemes, "scheme_code").groupBy("as_of", "structure_type", "asset_class", "sub_category").agg(
        F.count("*").alias("scheme_count"), F.sum("aum_inr").cast("decimal(38,4)").alias("aum_inr"))


def top_funds_by_category(metrics: DataFrame, dim_fund: DataFrame, sub_category: str,
                          metric: str = "cagr_3y", top_n: int = 10) -> DataFrame:
    """Top ``top_n`` funds of one sub-category by ``metric``, descending, nulls excluded."""
    if metric not in METRIC_COLUMNS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(METRIC_COLUMNS)}")
    f = dim_fund.where(F.col("sub_category") == sub_category).select(
        "scheme_code", "fund_name", "sub_category", "amc_name")
    ranked = (metrics.select("scheme_code", F.col(metric).alias("metric_value"))
              .where(F.col("metric_value").isNotNull())
              .join(f, "scheme_code", "inner")
              .orderBy(F.col("metric_value").desc(), F.col("scheme_code")).limit(top_n))
    w = Window.orderBy(F.col("metric_value").desc(), F.col("scheme_code"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_pos"), "scheme_code", "fund_name",
                         "sub_category", "amc_name", "metric_value")


def metrics_overview(performance: DataFrame) -> DataFrame:
    """Rounded overview ordered by 1-year CAGR (nulls last), with the risk-return flag."""
    cols = ("cagr_1y", "cagr_3y", "cagr_5y", "std_dev_1y", "max_drawdown", "sharpe_ratio", "beta")
    return performance.select(
        "scheme_code", "fund_name", "as_of", *[F.round(c, 2).alias(c) for c in cols],
        (F.col("cagr_1y").isNotNull() & F.col("std_dev_1y").isNotNull()).alias("in_risk_return"),
    ).orderBy(F.col("cagr_1y").desc_nulls_last(), F.col("scheme_code"))


def sharpe_ranking(performance: DataFrame, excluded) -> DataFrame:
    """Funds with a Sharpe ratio, ascending, leaving out ``excluded`` codes."""
    return (performance.where(F.col("sharpe_ratio").isNotNull() & ~F.col("scheme_code").isin(*excluded))
            .select("scheme_code", "fund_name", "sharpe_ratio")
            .orderBy("sharpe_ratio", "scheme_code"))


def segment_risk_pivot(dim_investor: DataFrame) -> DataFrame:
    """Investor counts by segment (rows) and risk profile (columns), zero-filled."""
    prof = F.coalesce(F.col("risk_profile"), F.lit("no_profile"))
    values = list(RISK_PROFILES) + ["no_profile"]
    p = dim_investor.select("investor_segment", prof.alias("p")).groupBy("investor_segment").pivot(
        "p", values).count()
    return p.select("investor_segment", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def monthly_sip_volume(fact_txn: DataFrame) -> DataFrame:
    """SIP amount and count per month, plus a total row with a null month."""
    sip = fact_txn.where(F.col("transaction_type") == "SIP").select(
        F.trunc("transaction_date", "month").alias("month"), "amount")
    return (sip.rollup("month").agg(F.sum("amount").cast("decimal(38,2)").alias("sip_amount"),
                                    F.count(F.lit(1)).alias("sip_count"))
            .orderBy(F.col("month").asc_nulls_last()))


def top_aum(aum: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest funds by AUM, ranked, with the total of those shown."""
    top = aum.orderBy(F.col("aum_inr").desc(), F.col("scheme_code")).limit(n)
    w = Window.orderBy(F.col("aum_inr").desc(), F.col("scheme_code"))
    whole = Window.partitionBy()
    return top.select(F.row_number().over(w).cast("int").alias("rank_pos"), "scheme_code", "fund_name",
                      "aum_inr", F.sum("aum_inr").over(whole).cast("decimal(38,4)").alias("top_total"))


def top5_leaderboards(performance: DataFrame, risk: DataFrame, segmentation: DataFrame,
                      n: int = 5) -> DataFrame:
    """Best 5-year CAGR (with tier), lowest volatility, and largest amount invested."""
    def board(df, name, value: Column, order: Column, code: str, tier_col: Column):
        top = (df.where(value.isNotNull()).select(F.col(code).alias("code"), value.cast("double").alias("value"),
                                                  tier_col.alias("tier"))
               .orderBy(order, F.col("code")).limit(n))
        w = Window.orderBy(order, F.col("code"))
        return top.select(F.lit(name).alias("board"), F.row_number().over(w).cast("int").alias("rank_pos"),
                          "code", "value", "tier")

    c5 = board(performance, "cagr_5y", F.col("cagr_5y"), F.col("value").desc(), "scheme_code",
               tier(F.col("cagr_5y"), CAGR_TIERS, CAGR_TOP_TIER))
    vol = board(risk, "low_volatility", F.col("std_dev_1y"), F.col("value").asc(), "scheme_code",
                F.col("risk_tier"))
    inv = board(segmentation, "invested", F.col("total_invested"), F.col("value").desc(), "investor_id",
                F.lit(None).cast("string"))
    return c5.unionByName(vol).unionByName(inv)


def default_as_of(fact_nav: DataFrame, as_of: dt.date | None) -> Column:
    """A given date, or the latest NAV-fact date as a scalar subquery."""
    if as_of is not None:
        return F.lit(as_of)
    return fact_nav.agg(F.max("date")).scalar()
