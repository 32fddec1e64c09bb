"""Dimension builders of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.config import BENCHMARK_SOURCE, FEED_SOURCE, INVESTOR_SEGMENTS, RISK_PROFILES
from fundlake.functions.dates import date_key, financial_quarter, financial_year
from fundlake.functions.text import (amc_short_name, base_fund_name, category_parts,
                                     missing_isin_to_null, option_type, plan_type, strip_ws)
from fundlake.operators.keys import assign_keys, numbered
from fundlake.session import written


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, fy_start_month: int = 4) -> DataFrame:
    """Daily calendar with a yyyymmdd key, ISO weekday and week, and fiscal labels."""
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, n).select(d.alias("full_date"))
    fd = F.col("full_date")
    month = F.month(fd)
    return base.select(
        date_key(fd).alias("date_key"), fd,
        (F.weekday(fd) + 1).alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayofyear(fd).alias("day_of_year"),
        F.weekofyear(fd).alias("week_of_year"),
        month.alias("month_num"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).alias("quarter"),
        F.year(fd).alias("year"),
        (F.weekday(fd) < 5).alias("is_weekday"),
        (F.last_day(fd) == fd).alias("is_month_end"),
        ((F.last_day(fd) == fd) & month.isin(3, 6, 9, 12)).alias("is_quarter_end"),
        ((month == 12) & (F.dayofmonth(fd) == 31)).alias("is_year_end"),
        financial_year(fd, fy_start_month).alias("financial_year"),
        financial_quarter(fd, fy_start_month).alias("financial_quarter"),
    )


def _nonempty_trimmed(frames: list[DataFrame], col: str, alias: str) -> DataFrame:
    parts = [f.select(strip_ws(col).alias(alias)) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(alias).isNotNull() & (F.col(alias) != "")).distinct()


def dim_amc(feed_rows: DataFrame, history: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct trimmed fund-house name, with short name and stable key."""
    names = _nonempty_trimmed([feed_rows, history], "amc", "amc_name")
    keys = assign_keys(names, "amc_name", "amc_key", existing, "ordered")
    return keys.select("amc_key", "amc_name", amc_short_name(F.col("amc_name")).alias("amc_short_name"))


def dim_category(feed_rows: DataFrame, history: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct raw category, split into structure, asset class and sub-category."""
    raw = _nonempty_trimmed([feed_rows, history], "scheme_type", "raw_category")
    keys = assign_keys(raw, "raw_category", "category_key", existing, "ordered")
    parts = category_parts(F.col("raw_category"))
    return keys.select("category_key", "raw_category", parts.structure_type.alias("structure_type"),
                       parts.asset_class.alias("asset_class"), parts.sub_category.alias("sub_category"))


def scheme_name_parse(feed_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Base fund name, plan and option of every distinct trimmed scheme name."""
    names = _nonempty_trimmed([feed_rows, history], "scheme_name", "scheme_name")
    n = F.col("scheme_name")
    return names.select("scheme_name", base_fund_name(n).alias("base_fund_name"),
                        plan_type(n).alias("plan_type"), option_type(n).alias("option_type"))


def feed_scheme_attributes(feed_rows: DataFrame, history: DataFrame) -> DataFrame:
    """One attribute row per trimmed feed scheme code: the most recent row.

    Chosen by an aggregate of a struct maximum (date, then history over the
    daily feed, then values), so it is deterministic and combines map-side.
    """
    def pick(df, prio):
        return df.select(
            strip_ws("scheme_code").alias("scheme_code"),
            F.struct(F.col("date"), F.lit(prio).alias("prio"),
                     strip_ws("scheme_name").alias("scheme_name"), strip_ws("amc").alias("amc"),
                     strip_ws("scheme_type").alias("scheme_type"),
                     F.col("isin_div_payout"), F.col("isin_div_reinvestment")).alias("a"))

    rows = pick(feed_rows, 1).unionByName(pick(history, 2))
    best = rows.groupBy("scheme_code").agg(F.max("a").alias("a"))
    return best.select("scheme_code", "a.scheme_name", "a.amc", "a.scheme_type",
                       "a.isin_div_payout", "a.isin_div_reinvestment")


def feed_labels(feed_rows: DataFrame, history: DataFrame) -> DataFrame:
    """``amc_name`` and ``raw_category`` of every feed scheme: of each the latest-dated text that isn't empty, or null."""
    def dated(df: DataFrame, rank: int) -> DataFrame:
        latest = {name: F.struct("date", F.lit(rank).alias("rank"), strip_ws(c).alias("text"))
                  for name, c in (("amc_name", "amc"), ("raw_category", "scheme_type"))}
        return df.select(strip_ws("scheme_code").alias("scheme_code"),
                         *[F.when(x.text != "", x).alias(name) for name, x in latest.items()])

    rows = dated(feed_rows, 1).unionByName(dated(history, 2))
    return rows.groupBy("scheme_code").agg(F.max("amc_name").getField("text").alias("amc_name"),
                                           F.max("raw_category").getField("text").alias("raw_category"))


FUND_COLUMNS = ("fund_key", "scheme_code", "fund_name", "base_fund_name", "plan_type", "option_type",
                "amc_name", "sub_category", "isin_growth", "isin_idcw", "source", "is_benchmark",
                "is_active", "inception_date", "raw_category")


def fund_rows(feed_rows: DataFrame, history: DataFrame, tickers: DataFrame) -> DataFrame:
    """Fund attributes without keys: feed schemes plus one row per quoted ticker."""
    attrs = feed_scheme_attributes(feed_rows, history)
    name = F.col("scheme_name")
    cat = category_parts(F.col("scheme_type"))
    feed = attrs.select(
        "scheme_code", name.alias("fund_name"), base_fund_name(name).alias("base_fund_name"),
        plan_type(name).alias("plan_type"), option_type(name).alias("option_type"),
        F.when(F.col("amc") != "", F.col("amc")).alias("amc_name"),
        F.when(F.col("scheme_type") != "", cat.sub_category).alias("sub_category"),
        missing_isin_to_null(F.col("isin_div_reinvestment")).alias("isin_growth"),
        missing_isin_to_null(F.col("isin_div_payout")).alias("isin_idcw"),
        F.lit(FEED_SOURCE).alias("source"), F.lit(False).alias("is_benchmark"),
        F.lit(True).alias("is_active"), F.lit(None).cast("date").alias("inception_date"),
        F.when(F.col("scheme_type") != "", F.col("scheme_type")).alias("raw_category"),
    )
    null_s = F.lit(None).cast("string")
    tick = tickers.select(
        F.col("ticker").alias("scheme_code"), F.col("fund_name"), null_s.alias("base_fund_name"),
        null_s.alias("plan_type"), null_s.alias("option_type"), null_s.alias("amc_name"),
        null_s.alias("sub_category"), null_s.alias("isin_growth"), null_s.alias("isin_idcw"),
        F.col("source"), (F.col("source") == BENCHMARK_SOURCE).alias("is_benchmark"),
        F.lit(True).alias("is_active"), F.lit(None).cast("date").alias("inception_date"),
        null_s.alias("raw_category"),
    )
    # A ticker never replaces a feed scheme of the same code.
    tick = tick.join(feed.select("scheme_code"), "scheme_code", "left_anti")
    return feed.unionByName(tick)


def dim_fund(feed_rows: DataFrame, history: DataFrame, tickers: DataFrame,
             existing: DataFrame | None = None) -> DataFrame:
    """Fund dimension with a stable ``fund_key``; feed schemes are numbered before tickers."""
    rows = written(fund_rows(feed_rows, history, tickers), "fund-attributes")  # read for the keys and for the rows
    order = rows.select("scheme_code", F.when(F.col("source") == FEED_SOURCE, 0).otherwise(1).alias("o"))
    if existing is None:
        keyed = numbered(order, ["o", "scheme_code"], "fund_key").drop("o")
    else:
        keyed = assign_keys(order, "scheme_code", "fund_key", existing, "ranged")
    return rows.join(keyed, "scheme_code").select(*FUND_COLUMNS)


def dim_investor(clean_txn: DataFrame, attrs: DataFrame, existing: DataFrame | None = None,
                 buckets: int = 256) -> DataFrame:
    """Investors seen in cleaned transactions with validated attributes and a stable key."""
    ids = clean_txn.select("investor_id").where(F.col("investor_id").isNotNull()).distinct()
    keys = assign_keys(ids, "investor_id", "investor_key", existing, "bucketed", buckets)
    risk = strip_ws("risk_profile")
    seg = strip_ws("investor_segment")
    a = attrs.select(
        "investor_id", "age_group", "city", "state",
        F.when(risk.isin(*RISK_PROFILES), risk).alias("risk_profile"),
        F.when(seg.isin(*INVESTOR_SEGMENTS), seg).alias("investor_segment"),
        "kyc_status")
    out = keys.join(a, "investor_id", "left")
    return out.select("investor_key", "investor_id", "age_group", "city", "state", "risk_profile",
                      "investor_segment", F.coalesce("kyc_status", F.lit(True)).alias("kyc_status"))
