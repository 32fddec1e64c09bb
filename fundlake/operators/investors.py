"""Figures of single investors and of groups of them: money-weighted returns, retention of plans and broken-down measures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import category_parts
from fundlake.session import written

LOWEST, HIGHEST = -0.99, 10.0
MONEY = "decimal(38,2)"


def money_weighted_rate(days: np.ndarray, flows: np.ndarray) -> float | None:
    """The yearly rate, nearest to 0, at which the discounted flows add up to nothing; None without one in range.

    With growth g = ln(1 + rate) the sum is smooth in g. It is evaluated on a fine grid that contains 0; each change of
    sign holds a root, and so may a turning point that comes close to 0.
    """
    years = days / 365.0
    total = lambda growth: float(flows @ np.exp(-growth * years))
    size = np.abs(flows).sum()
    if size == 0 or np.ptp(days) == 0:
        return 0.0 if abs(flows.sum()) <= 1e-12 * size else None
    low, high = np.log1p(LOWEST), np.log1p(HIGHEST)
    grid = np.concatenate([np.linspace(low, 0, 241), np.linspace(0, high, 161)[1:]])
    values = np.exp(-np.outer(grid, years)) @ flows
    roots = grid[values == 0].tolist()
    for at in np.flatnonzero(values[:-1] * values[1:] < 0):
        roots.append(crossing(total, grid[at], grid[at + 1]))
    inner, steps = values[1:-1], np.diff(values)
    for at in np.flatnonzero((inner * steps[:-1] < 0) & (inner * steps[1:] > 0)) + 1:
        turn = bisected(lambda growth: float((flows * years) @ np.exp(-growth * years)), grid[at - 1], grid[at + 1])
        if total(turn) * values[at] < 0:
            roots += [crossing(total, grid[at - 1], turn), crossing(total, turn, grid[at + 1])]
    return min(np.expm1(roots).tolist(), key=abs, default=None)


def crossing(function, low: float, high: float) -> float:
    """The root of a smooth function between two points of different signs, by the Illinois method: in about 8 steps."""
    last, value, other, opposite = low, function(low), high, function(high)
    for _ in range(100):
        at = last - value * (other - last) / (opposite - value)
        found = function(at)
        if found == 0 or abs(at - last) <= 1e-15:
            return at
        if found * value < 0:
            other, opposite = last, value
        else:
            opposite /= 2
        last, value = at, found
    return bisected(function, low, high)


def bisected(function, low: float, high: float) -> float:
    """A root between two points at which the function has different signs."""
    sign = np.sign(function(low))
    for _ in range(60):
        middle = (low + high) / 2
        if np.sign(function(middle)) == sign:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def investor_returns(transactions: DataFrame, prices: DataFrame, as_of: Column) -> DataFrame:
    """Money in and out, market value, gain and money-weighted yearly return of every investor at ``as_of``.

    ``prices`` holds the latest ``nav_price`` of each fund. Flows are added up by day before they are gathered, so an
    investor brings at most as many as the calendar has days.
    """
    bought = F.col("transaction_type").isin("SIP", "Lumpsum")
    amount, zero = F.col("amount"), F.lit(0).cast(MONEY)
    signed = F.when(bought, -amount).otherwise(amount)
    units = F.coalesce("units", F.lit(0).cast("decimal(18,4)"))
    rows = transactions.where(F.col("transaction_date") <= as_of)
    held = (rows.groupBy("investor_id", "scheme_code").agg(F.sum(F.when(bought, units).otherwise(-units)).alias("units"))
            .where("units > 0").join(prices, "scheme_code"))
    value = held.groupBy("investor_id").agg(
        F.sum(F.col("units").cast("decimal(20,4)") * F.col("nav_price").cast("decimal(17,4)")).cast("decimal(38,4)").alias("market_value"))
    daily = rows.groupBy("investor_id", "transaction_date").agg(
        F.sum(F.when(bought, amount)).alias("invested"), F.sum(F.when(~bought, amount)).alias("redeemed"), F.sum(signed).alias("flow"))
    totals = daily.groupBy("investor_id").agg(
        F.coalesce(F.sum("invested"), zero).cast(MONEY).alias("invested"), F.coalesce(F.sum("redeemed"), zero).cast(MONEY).alias("redeemed"),
        F.min("transaction_date").alias("first"),
        F.collect_list(F.struct(F.unix_date("transaction_date").alias("day"), F.col("flow").cast("double").alias("flow"))).alias("flows"))
    totals = totals.join(value, "investor_id", "left").withColumn("market_value", F.coalesce("market_value", F.lit(0).cast("decimal(38,4)")))
    flows = totals.select(
        "investor_id", "invested", "redeemed", "market_value",
        (F.col("market_value") + F.col("redeemed") - F.col("invested")).cast("decimal(38,4)").alias("gain"),
        F.col("flows.day").alias("days"), F.col("flows.flow").alias("flows"), F.unix_date(as_of).alias("today"))

    @F.pandas_udf("double")
    def rate(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for days, flows, today, value in batches:
            found = (money_weighted_rate(np.append(d, t) - min(d), np.append(f, float(v)))
                     for d, f, t, v in zip(days, flows, today, value, strict=True))
            yield pd.Series([None if r is None else 100 * r for r in found], dtype="float64")

    return flows.select("investor_id", "invested", "redeemed", "market_value", "gain",
                        rate("days", "flows", "today", F.col("market_value").cast("double")).alias("xirr_pct"))


def sip_retention(transactions: DataFrame) -> DataFrame:
    """How many investors of each starting month pay a plan in every later month, and how much.

    An investor starts in the month of their first SIP. Months without activity are listed with zeros, up to the last month
    with a transaction of any type.
    """
    month = F.trunc("transaction_date", "month").cast("date")
    last = transactions.agg(F.trunc(F.max("transaction_date"), "month")).scalar()
    paid = (transactions.where("transaction_type = 'SIP'").groupBy("investor_id", month.alias("month"))
            .agg(F.sum("amount").alias("amount")))
    started = paid.groupBy("investor_id").agg(F.min("month").alias("cohort_month"))
    apart = lambda later, earlier: F.months_between(later, earlier).cast("int")
    active = (paid.join(started, "investor_id").groupBy("cohort_month", apart("month", "cohort_month").alias("month_no"))
              .agg(F.count("*").alias("active_investors"), F.sum("amount").cast(MONEY).alias("sip_amount")))
    sizes = started.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), apart(last, "cohort_month"))).alias("month_no"))
    seen = F.coalesce("active_investors", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "month_no"], "left").select(
        "cohort_month", "month_no", "cohort_size", seen.alias("active_investors"), (seen / F.col("cohort_size") * 100).alias("retention_pct"),
        F.coalesce("sip_amount", F.lit(0).cast(MONEY)).alias("sip_amount"))


def kpi_breakdown(transactions: DataFrame, holdings: DataFrame, labels: DataFrame, investors: DataFrame, metrics: DataFrame) -> DataFrame:
    """Headline measures for all business and for every fund house, category and investor attribute.

    ``holdings`` has the value of each investor's units of a fund they have transactions of, ``labels`` the house and category of
    each scheme, ``investors`` their attributes and ``metrics`` the volatility of each fund. Amounts are added up by fund for the
    dimensions of funds and by investor for the others; only the investors of a fund dimension's groups are told apart by both.
    """
    kind, amount, none = F.col("transaction_type"), F.col("amount"), F.lit(0).cast("decimal(38,8)")
    worth = F.coalesce("value", none)
    held = holdings.join(metrics.select("scheme_code", "std_dev_1y"), "scheme_code", "left").select(
        "investor_id", "scheme_code", worth.alias("worth"), (worth.cast("double") * F.coalesce("std_dev_1y", F.lit(0.0))).alias("risk"))
    rows = transactions.select(
        "investor_id", "scheme_code", F.when(kind == "SIP", amount).alias("sip"), F.when(kind == "Redemption", amount).alias("redeemed"),
        F.when(kind != "Redemption", amount).alias("invested"), amount.alias("total"), none.alias("worth"), F.lit(0.0).alias("risk"))
    rows = rows.unionByName(written(held, "holding-values"), allowMissingColumns=True)
    category = category_parts(F.col("raw_category"))
    funds = labels.select("scheme_code", "amc_name", F.when(F.col("raw_category").isNotNull(), category.asset_class).alias("asset_class"),
                          F.when(F.col("raw_category").isNotNull(), category.sub_category).alias("sub_category"))
    sums = ["sip", "redeemed", "invested", "total", "worth", "risk"]

    def grouped(key: str, attributes: DataFrame, dimensions: tuple[str, ...], investors: int) -> DataFrame:
        """The sums of each ``key`` under its value of every dimension; each row counts for so many ``investors``."""
        totals = rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums]).join(attributes, key, "left").withColumn("all", F.lit(None).cast("string"))
        values = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in dimensions])
        return totals.select(F.inline(values), F.lit(investors).cast("long").alias("investors"), *sums)

    found = grouped("investor_id", investors, ("all", "investor_segment", "risk_profile", "state"), 1).unionByName(
        grouped("scheme_code", funds, ("amc_name", "asset_class", "sub_category"), 0))
    for c in ("amc_name", "asset_class", "sub_category"):
        clients = transactions.select("investor_id", "scheme_code").join(funds, "scheme_code", "left").select("investor_id", F.col(c).alias("value")).distinct()
        found = found.unionByName(clients.groupBy(F.lit(c).alias("dimension"), "value").agg(F.count("*").alias("investors")), allowMissingColumns=True)
    found = found.groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in ["investors", *sums]])
    share = lambda part, of: F.try_divide(F.coalesce(F.col(part).cast("double"), F.lit(0.0)), F.col(of).cast("double"))
    return found.select(
        "dimension", "value", F.col("worth").cast("decimal(38,8)").alias("aum"), "investors",
        F.coalesce("sip", F.lit(0)).cast(MONEY).alias("sip_inflow"), (share("redeemed", "total") * 100).alias("redemption_rate_pct"),
        share("invested", "investors").alias("avg_investment"), share("risk", "worth").alias("portfolio_volatility"))
