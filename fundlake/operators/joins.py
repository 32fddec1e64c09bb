"""Star joins, daily returns, benchmark alignment and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nav_series(fact_nav: DataFrame, dim_fund: DataFrame, sources, codes=None) -> DataFrame:
    """``(scheme_code, date, nav, source, is_benchmark)`` for funds of the given sources."""
    funds = dim_fund.where(F.col("source").isin(*sources))
    if codes:
        funds = funds.where(F.col("scheme_code").isin(*codes))
    funds = funds.select("scheme_code", "source", "is_benchmark")
    return fact_nav.select("scheme_code", "date", F.col("nav").cast("double").alias("nav")).join(
        funds, "scheme_code", "inner")


def series_window() -> Window:
    return Window.partitionBy("scheme_code").orderBy("date")


def daily_returns(series: DataFrame) -> DataFrame:
    """Simple return between consecutive rows of each series, whatever the gap.

    A series holds one row per trading day, so its window is bounded by the
    calendar however large the table grows.
    """
    w = series_window()
    prev_nav = F.lag("nav").over(w)
    prev_date = F.lag("date").over(w)
    out = series.select("scheme_code", "date", prev_date.alias("prev_date"),
                        (F.col("nav") / prev_nav - 1).alias("r"))
    return out.where(F.col("prev_date").isNotNull())


def benchmark_returns(returns: DataFrame, benchmark: str) -> DataFrame:
    """The benchmark's daily returns: one row per trading day (calendar-bounded)."""
    return returns.where(F.col("scheme_code") == benchmark).select("date", F.col("r").alias("r_bench"))


def benchmark_align(returns: DataFrame, benchmark: str) -> DataFrame:
    """Fund and benchmark returns on the dates both have (benchmark excluded).

    The benchmark side has at most one row per calendar day, a bound that
    does not grow with the number of funds, so it is broadcast.
    """
    bench = benchmark_returns(returns, benchmark)
    funds = returns.where(F.col("scheme_code") != benchmark)
    return funds.join(F.broadcast(bench), "date", "inner").select(
        "scheme_code", "date", F.col("r").alias("r_fund"), "r_bench")


def asof_lookback(nav: Column, date: Column, target: Column, tolerance_days: int) -> Column:
    """NAV on the latest date in [target - tol, target], else the earliest in (target, target + tol].

    Two aggregates over the rows of a group; the earlier side wins even when
    a later date is nearer.
    """
    back = F.max_by(nav, F.when((date >= F.date_sub(target, tolerance_days)) & (date <= target), date))
    fwd = F.min_by(nav, F.when((date > target) & (date <= F.date_add(target, tolerance_days)), date))
    return F.coalesce(back, fwd)


def latest_on_or_before(df: DataFrame, keys: list[str], order_col: str, as_of: Column | None) -> DataFrame:
    """Latest row per key with ``order_col <= as_of`` (no staleness limit).

    Uses an aggregate of a struct maximum instead of ranking rows, so a key
    with very many rows is reduced map-side.
    """
    if as_of is not None:
        df = df.where(F.col(order_col) <= as_of)
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("__p"))
    return best.select(*keys, *[F.col(f"__p.{c}").alias(c) for c in [order_col] + others])
