"""Named jobs over a landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the landed sources as ``<name>.parquet``.  Jobs that publish
a snapshot write it below the session's shared folder (see
:func:`fundlake.session.shared_dir`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.config import (MARKET_COLUMNS, METRIC_COLUMNS, RETURN_COLUMNS, RISK_ADJUSTED_COLUMNS, RISK_COLUMNS,
                             Params)
from fundlake.operators import churn, facts, forecast, frontier, fund_history, investors, quality, rolling, simulation, tax_lots
from fundlake.operators.cleaning import REQUIRED_TXN_COLUMNS
from fundlake.operators.facts import FACT_NAV_COLUMNS
from fundlake.plans import measures, views
from fundlake.plans.loads import StarStore
from fundlake.plans.warehouse import Warehouse
from fundlake.session import shared_dir, written
from fundlake.sources.history import merge_history
from fundlake.sources.snapshots import write_snapshot

log = logging.getLogger("fundlake.jobs")

FEED_ROW_COLUMNS = ("file_name", "line_no", "scheme_code", "isin_div_payout", "isin_div_reinvestment",
                         "scheme_name", "nav", "date", "amc", "scheme_type")
FUND_DIM_COLUMNS = ("fund_key", "scheme_code", "fund_name", "base_fund_name", "plan_type", "option_type",
                    "amc_name", "sub_category", "isin_growth", "isin_idcw", "source", "is_benchmark",
                    "is_active", "inception_date")
# Default "now" for freshness checks when none is injected: the run date.
QUALITY_REQUIRED = ("ticker", "date", "nav")
QUALITY_KEY = ("ticker", "date")


def _wh(spark: SparkSession, root: str, **params) -> Warehouse:
    return Warehouse(spark, root, Params(**params) if params else None)


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """Folder for tables and snapshots written from one landing folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fundlake-tables-{tag}"


def _published(df: DataFrame, path: str, stamp: dt.date | None = None) -> DataFrame:
    """``df`` written as today's snapshot (replacing that date) and read back."""
    return write_snapshot(df, path, stamp or dt.date.today()).select(*df.columns)


def _logged(report: DataFrame) -> None:
    """Log a report of a few rows."""
    for row in report.collect():
        log.info("%s", row.asDict())


def _star(spark: SparkSession, root: str, store_root: str | None) -> StarStore:
    """The stored star schema of a landing folder, or the one below ``store_root``."""
    return StarStore(spark, store_root or f"{warehouse_dir(spark, root)}/star")


# ---- sources -------------------------------------------------------------
def nav_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed feed file, publish it partitioned by feed date, and read it back."""
    w = _wh(spark, root)
    path = f"{warehouse_dir(spark, root)}/raw/feed"
    back = write_snapshot(w.feed_rows_dated, path, partition_col="feed_date")
    _logged(quality.feed_profile(back))
    return back.select(*FEED_ROW_COLUMNS)


def latest_feed_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the newest feed file(s) only."""
    cols = [c for c in FEED_ROW_COLUMNS if not c.startswith("isin")]
    return _wh(spark, root).latest_feed_rows.select(*cols)


def nav_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed history chunks (latest landed wins) and publish a dated snapshot."""
    merged = merge_history(_wh(spark, root).raw("feed_nav"))
    return _published(merged, f"{warehouse_dir(spark, root)}/raw/history")


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch per ticker and day, published as a dated raw snapshot."""
    w = _wh(spark, root)
    return _published(w.quotes, f"{warehouse_dir(spark, root)}/raw/quotes")


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned quotes in the unified NAV layout, published as a processed snapshot with a logged quality report."""
    w = _wh(spark, root)
    back = _published(w.clean_quotes, f"{warehouse_dir(spark, root)}/processed/quotes")
    _logged(quality.quality_report(back, "quotes", QUALITY_REQUIRED, QUALITY_KEY, "date", w.params.quotes_max_age, _now(w)))
    return back


def clean_feed_nav(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned feed rows with per-scheme outlier flags, published as a processed snapshot with a logged quality report."""
    w = _wh(spark, root)
    back = _published(w.clean_feed.drop("fetch_timestamp"), f"{warehouse_dir(spark, root)}/processed/feed")
    _logged(quality.quality_report(back, "feed", QUALITY_REQUIRED, QUALITY_KEY, "date", w.params.feed_max_age, _now(w)))
    return back


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned transactions, published as a processed snapshot."""
    w = _wh(spark, root)
    missing = set(REQUIRED_TXN_COLUMNS) - set(w.raw("fund_txns").columns)
    if missing:
        raise ValueError(f"landed transactions lack {sorted(missing)}")
    back = _published(w.clean_transactions, f"{warehouse_dir(spark, root)}/processed/transactions")
    _logged(quality.freshness(back, "transaction_date", w.params.transactions_max_age, _now(w), "transactions"))
    return back


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).rejected_transactions


def equity_scheme_pool(spark: SparkSession, root: str) -> DataFrame:
    from fundlake.operators.cleaning import equity_scheme_pool as pool

    w = _wh(spark, root)
    return pool(w.latest_feed_rows, w.params.equity_pool_min)


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.feed_profile(w.feed_rows, "feed").unionByName(
        quality.quote_profile(w.quotes, w.params.local_tz, "quotes"))


# ---- dimensions and facts ------------------------------------------------
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, with ``is_trading_day`` marking the dates that have a NAV fact.

    The NAV dates are one row per calendar day at most, so the flag is a
    join of two calendar-bounded tables.
    """
    w = _wh(spark, root)
    days = w.fact_nav_wide.select(F.col("date").alias("full_date")).distinct().withColumn("__t", F.lit(True))
    return (w.dim_date.join(days, "full_date", "left")
            .withColumn("is_trading_day", F.coalesce("__t", F.lit(False))).drop("__t")
            .select(*w.dim_date.columns, "is_trading_day"))


def dim_amc(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored dimension after merging what has landed; keys once given never change."""
    return _star(spark, root, store_root).load_dimension("dim_amc", _wh(spark, root))


def dim_category(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored dimension after merging what has landed; keys once given never change."""
    return _star(spark, root, store_root).load_dimension("dim_category", _wh(spark, root))


def dim_fund(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored dimension after merging what has landed; keys once given never change."""
    return _star(spark, root, store_root).load_dimension("dim_fund", _wh(spark, root)).select(*FUND_DIM_COLUMNS)


def scheme_name_parse(spark: SparkSession, root: str) -> DataFrame:
    from fundlake.operators.dimensions import scheme_name_parse as parse

    w = _wh(spark, root)
    return parse(w.feed_rows, w.history)


def dim_investor(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored dimension after merging what has landed; keys once given never change."""
    return _star(spark, root, store_root).load_dimension("dim_investor", _wh(spark, root))


def fact_nav(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored NAV fact after merging what has landed; the numbers of loaded and dropped rows are logged."""
    return _star(spark, root, store_root).load_nav(_wh(spark, root)).select(*FACT_NAV_COLUMNS)


def rejected_nav(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).rejected_nav


def fact_transactions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored transactions after inserting unseen ones; rejected rows are written to a quarantine table."""
    return _star(spark, root, store_root).load_transactions(_wh(spark, root))


def fact_sip(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored monthly SIP fact after merging what has landed."""
    return _star(spark, root, store_root).load_sip(_wh(spark, root).fact_transactions)


# ---- series and metrics --------------------------------------------------
def nav_series(spark: SparkSession, root: str, sources: tuple[str, ...] | None = None,
               codes: tuple[str, ...] | None = None) -> DataFrame:
    """NAV series of the funds of some sources (quoted funds by default), or of some codes among them."""
    return _wh(spark, root).nav_series(sources, codes)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).daily_returns


def benchmark_align(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).benchmark_align


def _stored_metrics(spark: SparkSession, root: str, store_root: str | None, columns: tuple[str, ...], **params) -> DataFrame:
    """Compute the metrics, write ``columns`` into the stored returns fact, and return them."""
    metrics = _wh(spark, root, **{name: value for name, value in params.items() if value is not None}).fund_metrics
    _star(spark, root, store_root).load_metrics(metrics, columns)
    return metrics


def fund_metrics(spark: SparkSession, root: str, sources: tuple[str, ...] | None = None, codes: tuple[str, ...] | None = None,
                 as_of: dt.date | None = None, store_root: str | None = None) -> DataFrame:
    """All metrics of every quoted fund, or of the given sources and codes, as of its last date or ``as_of``."""
    return _stored_metrics(spark, root, store_root, METRIC_COLUMNS, metric_sources=sources, fund_codes=codes, as_of=as_of)


def return_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _stored_metrics(spark, root, store_root, RETURN_COLUMNS).select("scheme_code", "as_of", *RETURN_COLUMNS)


def risk_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _stored_metrics(spark, root, store_root, RISK_COLUMNS).select("scheme_code", "as_of", *RISK_COLUMNS)


def risk_adjusted_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _stored_metrics(spark, root, store_root, RISK_ADJUSTED_COLUMNS).select(
        "scheme_code", "as_of", *RISK_ADJUSTED_COLUMNS)


def market_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _stored_metrics(spark, root, store_root, MARKET_COLUMNS).select("scheme_code", "as_of", "beta", "alpha")


def feed_fund_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).feed_fund_metrics


def monthly_fund_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Back-fill of the returns fact: all thirteen metrics at every month end."""
    return _wh(spark, root).monthly_fund_metrics


# ---- views and reports ---------------------------------------------------
def _performance(w: Warehouse) -> DataFrame:
    return views.fund_performance(w.fund_metrics, w.dim_fund, w.dim_amc, w.dim_category)


def fund_performance(spark: SparkSession, root: str) -> DataFrame:
    return _performance(_wh(spark, root))


def investor_segmentation(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return views.investor_segmentation(w.dim_investor, w.fact_transactions)


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return views.risk_summary(w.fund_metrics, w.dim_fund)


def _aum(w: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    return views.fund_aum(w.fact_sip, w.fact_nav_wide, w.dim_fund,
                          views.default_as_of(w.fact_nav_wide, as_of))


def fund_aum(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Assets under management of every fund at a date, by default the last one with prices."""
    return _aum(_wh(spark, root), as_of)


def investor_holdings(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """What every investor holds at a date, by default the last one with prices."""
    w = _wh(spark, root)
    return views.investor_holdings(w.fact_sip, w.fact_nav_wide, views.default_as_of(w.fact_nav_wide, as_of))


def monthly_aum(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return views.monthly_aum(w.fact_sip, w.fact_nav_wide)


def top_funds_by_category(spark: SparkSession, root: str, sub_category: str | None = None,
                          metric: str = "cagr_3y", top_n: int = 10) -> DataFrame:
    """Top funds of a sub-category; without one, the sub-category with most ranked funds."""
    w = _wh(spark, root)
    if sub_category is None:
        ranked = (w.feed_fund_metrics.where(F.col(metric).isNotNull()).join(w.dim_fund, "scheme_code")
                  .where(F.col("sub_category").isNotNull())
                  .groupBy("sub_category").count().orderBy(F.desc("count"), "sub_category").first())
        sub_category = ranked["sub_category"] if ranked else ""
    return views.top_funds_by_category(w.feed_fund_metrics, w.dim_fund, sub_category, metric, top_n)


def metrics_overview(spark: SparkSession, root: str) -> DataFrame:
    return views.metrics_overview(_performance(_wh(spark, root)))


def sharpe_ranking(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return views.sharpe_ranking(_performance(w), [w.params.benchmark])


def segment_risk_pivot(spark: SparkSession, root: str) -> DataFrame:
    return views.segment_risk_pivot(_wh(spark, root).dim_investor)


def monthly_sip_volume(spark: SparkSession, root: str) -> DataFrame:
    return views.monthly_sip_volume(_wh(spark, root).fact_transactions)


def top_aum(spark: SparkSession, root: str) -> DataFrame:
    return views.top_aum(_aum(_wh(spark, root)))


def top5_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return views.top5_leaderboards(_performance(w), views.risk_summary(w.fund_metrics, w.dim_fund),
                                   views.investor_segmentation(w.dim_investor, w.fact_transactions))


# ---- measures ------------------------------------------------------------
def aum_kpis(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.aum_kpis(spark, _aum(w), w.fact_sip)


def return_kpis(spark: SparkSession, root: str) -> DataFrame:
    return measures.return_kpis(_wh(spark, root).fund_metrics)


def best_funds(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.best_funds(w.fund_metrics, w.dim_fund)


def return_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.return_vs_benchmark(w.fund_metrics, w.params.benchmark)


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.risk_kpis(w.fund_metrics, w.params.risk_free_pct)


def portfolio_volatility(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.portfolio_volatility(_aum(w), w.feed_fund_metrics)


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.risk_tier_distribution(views.risk_summary(w.fund_metrics, w.dim_fund))


def category_rank(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.category_rank(w.feed_fund_metrics, w.dim_fund)


def investor_kpis(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return measures.investor_kpis(spark, w.dim_investor, w.fact_transactions)


def sip_trend(spark: SparkSession, root: str) -> DataFrame:
    return measures.sip_trend(_wh(spark, root).fact_transactions)


# ---- quality -------------------------------------------------------------
def _now(w: Warehouse) -> dt.date:
    return w.params.today


def dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.completeness(_wh(spark, root).quotes)


def dq_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_violations(spark, _wh(spark, root).raw("fund_txns"))


def dq_freshness(spark: SparkSession, root: str, now: dt.date | None = None) -> DataFrame:
    w = _wh(spark, root)
    now = now or _now(w)
    p = w.params
    return quality.union_all([
        quality.freshness(w.clean_quotes, "date", p.quotes_max_age, now, "quotes"),
        quality.freshness(w.clean_feed, "date", p.feed_max_age, now, "feed"),
        quality.freshness(w.clean_transactions, "transaction_date", p.transactions_max_age, now,
                          "transactions")])


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.union_all([
        quality.duplicates(w.raw("price_quotes"), ["ticker", "date"], "quotes"),
        quality.duplicates(w.raw("feed_nav"), ["scheme_code", "date"], "feed_history"),
        quality.duplicates(w.raw("fund_txns"), w.raw("fund_txns").columns, "transactions"),
        quality.duplicates(w.feed_rows, ["scheme_code", "date"], "feed")])


def dq_anomalies(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.anomalies(w.quotes_trimmed, "close", "ticker", w.params.z_threshold)


def dq_report(spark: SparkSession, root: str, now: dt.date | None = None) -> DataFrame:
    w = _wh(spark, root)
    now = now or _now(w)
    p = w.params
    return quality.quality_report(w.clean_quotes, "nav_quotes_clean", QUALITY_REQUIRED, QUALITY_KEY, "date",
                                  p.quotes_max_age, now).unionByName(
        quality.quality_report(w.clean_feed, "nav_feed_clean", QUALITY_REQUIRED, QUALITY_KEY, "date",
                               p.feed_max_age, now))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.orphans(w.fact_nav, w.dim_fund, w.fact_transactions, w.dim_investor)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.table_counts({
        "dim_date": w.dim_date, "dim_amc": w.dim_amc, "dim_category": w.dim_category,
        "dim_fund": w.dim_fund, "dim_investor": w.dim_investor, "fact_nav": w.fact_nav,
        "fact_transactions": w.fact_transactions, "fact_sip": w.fact_sip, "fact_returns": w.fund_metrics})


def dq_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Serving readiness: view row counts, calendar bounds and funds with full metrics."""
    w = _wh(spark, root)
    p = w.params
    counts = quality.table_counts({
        "fund_performance_rows": _performance(w),
        "investor_segmentation_rows": views.investor_segmentation(w.dim_investor, w.fact_transactions),
        "risk_summary_rows": views.risk_summary(w.fund_metrics, w.dim_fund),
        "fund_aum_rows": _aum(w)}).select(F.col("table_name").alias("check"),
                                          F.col("row_count").alias("observed"),
                                          (F.col("row_count") > 0).alias("passed"))
    cal = w.dim_date.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    lo_key = int(p.calendar_start.strftime("%Y%m%d"))
    hi_key = int(p.calendar_end.strftime("%Y%m%d"))
    bounds = cal.select(F.explode(F.array(
        F.struct(F.lit("calendar_min").alias("check"), F.col("lo").cast("long").alias("observed"),
                 (F.col("lo") == lo_key).alias("passed")),
        F.struct(F.lit("calendar_max").alias("check"), F.col("hi").cast("long").alias("observed"),
                 (F.col("hi") == hi_key).alias("passed")))).alias("x")).select("x.*")
    full = w.fund_metrics.where(
        F.col("cagr_1y").isNotNull() & F.col("cagr_3y").isNotNull() & F.col("cagr_5y").isNotNull()
        & F.col("std_dev_1y").isNotNull() & F.col("max_drawdown").isNotNull()).agg(
        F.lit("funds_with_full_metrics").alias("check"), F.count(F.lit(1)).cast("long").alias("observed"))
    full = full.withColumn("passed", F.col("observed") > 0)
    return counts.unionByName(bounds).unionByName(full)


# ---- loads, keys, copies and checks -------------------------------------
def _new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a loading job."""
    from fundlake.session import run_dir

    return run_dir(spark, name)


def warehouse_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Full load from landed files into the stored star schema and returns fact.

    Dimensions, then facts, then all thirteen metrics are merged into the
    tables below ``store_root`` (a fresh folder by default).
    Returns the row count of every stored table.  Loading the same files
    again changes nothing.
    """
    store = StarStore(spark, store_root or _new_store_root(spark, "refresh"))
    return store.load(_wh(spark, root))


def returns_column_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the returns fact the way the four metric jobs do: each merges only its own columns.

    Starting from an empty table, the return, risk, market and risk-adjusted
    groups are merged in turn by (scheme_code, as_of); the stored table then
    holds every metric.  Returns the stored table.
    """
    metrics = _wh(spark, root).fund_metrics  # computed once for all four merges
    store = StarStore(spark, store_root or _new_store_root(spark, "returns"))
    for group in (RETURN_COLUMNS, RISK_COLUMNS, MARKET_COLUMNS, RISK_ADJUSTED_COLUMNS):
        store.load_metrics(metrics, group)
    return store.read("fact_returns").select("scheme_code", "as_of", *METRIC_COLUMNS)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable surrogate keys over two loads of the fund and investor dimensions.

    The first load numbers the scheme codes of the landed history and the
    investors of transactions landed before the last batch month; the second
    load sees every scheme, ticker and investor.  Keys of the first load are
    kept, and new natural keys are numbered above the stored maximum (funds
    in code order, investors in parallel hash buckets).  Returns
    ``(dimension, natural_key, surrogate_key, assigned_in_load)``.
    """
    from fundlake.operators.keys import assign_keys

    w = _wh(spark, root)
    history_codes = w.history.select("scheme_code")
    all_codes = w.dim_fund.select("scheme_code")
    funds1 = assign_keys(history_codes, "scheme_code", "fund_key", None, "ranged")
    funds2 = assign_keys(all_codes, "scheme_code", "fund_key", funds1, "ranged")
    txn = w.clean_transactions
    last_month = txn.agg(F.trunc(F.max("batch_date"), "month")).scalar()
    early = txn.where(F.col("batch_date") < last_month).select("investor_id")
    inv1 = assign_keys(early, "investor_id", "investor_key", None, "bucketed", w.params.key_buckets)
    inv2 = assign_keys(txn.select("investor_id"), "investor_id", "investor_key", inv1, "bucketed",
                       w.params.key_buckets)

    def tag(second, first, dim, nat, key):
        marked = second.join(first.select(nat, F.lit(1).alias("__first")), nat, "left")
        return marked.select(F.lit(dim).alias("dimension"), F.col(nat).alias("natural_key"),
                             F.col(key).cast("long").alias("surrogate_key"),
                             F.coalesce("__first", F.lit(2)).alias("assigned_in_load"))

    return tag(funds2, funds1, "dim_fund", "scheme_code", "fund_key").unionByName(
        tag(inv2, inv1, "dim_investor", "investor_id", "investor_key"))


def bulk_copy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy landed transactions into a typed warehouse table, partitioned by landing month, in two steps.

    First every batch landed before the last month is appended; then the last month is copied with its old rows replaced, as
    a rerun of a day's copy would. Values are cast to the processed transaction schema. Returns one report row per
    step: rows copied and rows in the table afterwards.
    """
    from pyspark.sql.types import StructType

    from fundlake.sources.jdbc import bulk_copy as copy

    schema = StructType.fromDDL(
        "investor_id string, scheme_code string, transaction_date timestamp, amount double, "
        "transaction_type string, units double, nav_at_transaction double, batch_date date")
    w = _wh(spark, root)
    typed = w.clean_transactions
    last_month = w.raw("fund_txns").agg(F.trunc(F.max("batch_date"), "month")).first()[0]
    path = target or f"{_new_store_root(spark, 'copy')}/transactions"
    month = F.date_format("batch_date", "yyyyMM").cast("int")
    first = copy(typed.where(F.col("batch_date") < last_month), path, schema, month)
    again = copy(typed.where(F.col("batch_date") >= last_month), path, schema, month, "replace")
    return (first.select(F.lit("initial").alias("step"), "*")
            .unionByName(again.select(F.lit("rerun_last_month").alias("step"), "*")))


def jdbc_scan(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Read a database query's result in parallel ranges of a numeric column.

    The NAV fact is written to the database table ``FACT_NAV`` and read back
    with a query split into eight ranges of ``date_key``.  Without ``url``
    an in-memory embedded database of this Spark process is used (no
    server, nothing leaves the process), which only local mode can share
    between tasks; on a cluster pass the warehouse database's URL.
    """
    from fundlake.sources.jdbc import jdbc_scan as scan

    w = _wh(spark, root)
    nav = w.fact_nav.select("scheme_code", "date_key", F.col("nav").cast("double").alias("nav"), "source")
    if url is None:
        url = f"jdbc:derby:memory:fundlake{abs(hash(root)) % 10**8};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    (nav.write.mode("overwrite")
     .option("createTableColumnTypes", "scheme_code VARCHAR(64), source VARCHAR(32)")
     .jdbc(url, "FACT_NAV", properties=props))
    bounds = nav.agg(F.min("date_key"), F.max("date_key")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    # Spark creates the columns with quoted lower-case names.
    query = 'SELECT "scheme_code", "date_key", "nav", "source" FROM FACT_NAV WHERE "nav" > 0'
    return scan(spark, url, query, '"date_key"', lo, hi + 1, 8, props)


def _tables(w: Warehouse) -> dict[str, DataFrame]:
    """Every warehouse table. Those that a warehouse doesn't keep are written, as each rule would build them again."""
    return {"dim_date": w.dim_date, "dim_amc": written(w.dim_amc, "dim-amc"), "dim_category": written(w.dim_category, "dim-category"),
            "dim_fund": w.dim_fund, "dim_investor": written(w.dim_investor, "dim-investor"), "fact_nav": w.fact_nav,
            "fact_transactions": w.fact_transactions, "fact_sip": written(w.fact_sip, "fact-sip"),
            "fact_returns": w.fund_metrics}


def dq_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every not-null, unique, allowed-value and foreign-key rule of the warehouse."""
    from fundlake.operators.checks import constraint_violations

    return constraint_violations(_tables(_wh(spark, root)))


def dq_metric_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Metric range warnings (never failures) for the fund metrics and the feed-scheme metrics."""
    from fundlake.operators.checks import metric_bounds

    w = _wh(spark, root)
    return metric_bounds(spark, w.fund_metrics.unionByName(w.feed_fund_metrics))


# ---- operator-level jobs ---------------------------------------------------
def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest partition of the parsed-feed snapshot store.

    The parsed feed is published partitioned by feed date (a rerun of a
    date replaces it); reading the newest one prunes every other partition
    at the scan.
    """
    from fundlake.sources.snapshots import latest_snapshot as newest

    w = _wh(spark, root)
    path = f"{warehouse_dir(spark, root)}/raw/feed"
    write_snapshot(w.feed_rows_dated, path, partition_col="feed_date")
    return newest(spark, path, "feed_date").select(*FEED_ROW_COLUMNS)


def file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions read by file suffix (Parquet, else CSV with a header) and typed."""
    from fundlake.operators.cleaning import clean_transactions as clean
    from fundlake.sources.snapshots import read_file

    return clean(read_file(spark, f"{root.rstrip('/')}/fund_txns.parquet"))


def snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned transactions as today's snapshot twice; the rerun replaces, never appends."""
    w = _wh(spark, root)
    path = f"{warehouse_dir(spark, root)}/processed/transactions-rerun"
    _published(w.clean_transactions, path)
    return _published(w.clean_transactions, path)


def local_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Ingested quotes with the quote instant replaced by its calendar date in the local zone."""
    from fundlake.operators.cleaning import local_trade_date as to_local

    w = _wh(spark, root)
    return to_local(w.quotes, "date", w.params.local_tz)


def drop_trailing_null(spark: SparkSession, root: str) -> DataFrame:
    """Local-date quotes without each ticker's unsettled last row (null close)."""
    return _wh(spark, root).quotes_trimmed


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed quotes with the per-ticker z-score outlier flag on close."""
    from fundlake.operators.cleaning import flag_outliers as flag

    w = _wh(spark, root)
    return flag(w.quotes_trimmed, "close", "ticker", w.params.z_threshold)


def canonical_txn_type(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transaction-type text with its canonical type and row count."""
    from fundlake.functions.text import txn_type_canonical

    raw = _wh(spark, root).raw("fund_txns")
    return raw.groupBy(F.col("transaction_type").alias("raw_type")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        "raw_type", txn_type_canonical(F.col("raw_type")).alias("transaction_type"), "rows")


def clean_nav(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned quotes and cleaned feed rows together in the unified NAV layout."""
    w = _wh(spark, root)
    return w.clean_quotes.unionByName(w.clean_feed)


def dq_not_null_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate report of each cleaned NAV source: rows, tickers and outliers (fails on a null key)."""
    w = _wh(spark, root)
    return quality.cleaned_summary(w.clean_quotes, "quotes").unionByName(
        quality.cleaned_summary(w.clean_feed, "feed"))


def resolve_keys(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Transactions with their date, fund and investor surrogate keys, or the first key that is missing.

    The keys are those of the stored dimensions, into which new funds and investors are merged first.
    Keys are looked up in the order date, fund, investor; ``reject_reason``
    names the first lookup that failed (null when all resolve).
    """
    from fundlake.functions.dates import date_key

    w = _wh(spark, root)
    t = w.clean_transactions.where(F.col("transaction_type") != "Unknown")
    dates = w.dim_date.select("date_key", F.lit(True).alias("__d"))
    store = _star(spark, root, store_root)
    funds = store.load_dimension("dim_fund", w).select("scheme_code", "fund_key")
    invs = store.load_dimension("dim_investor", w).select("investor_id", "investor_key")
    j = (t.withColumn("date_key", date_key(F.to_date("transaction_date")))
         .join(dates, "date_key", "left").join(funds, "scheme_code", "left").join(invs, "investor_id", "left"))
    reason = (F.when(F.col("__d").isNull(), F.lit("unmapped_date"))
              .when(F.col("fund_key").isNull(), F.lit("unmapped_fund"))
              .when(F.col("investor_key").isNull(), F.lit("unmapped_investor")))
    return j.select("investor_id", "scheme_code", "transaction_date", "transaction_type", "amount", "batch_date",
                    F.when(F.col("__d").isNotNull(), F.col("date_key")).alias("date_key"),
                    "fund_key", "investor_key", reason.alias("reject_reason"))


def asof_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Start NAV of every quoted fund and horizon: the look-back row the trailing returns use.

    ``target`` is the as-of date (the fund's last date) minus N years; the
    start is the last NAV in [target - 30 days, target], else the first in
    (target, target + 30 days].  Rows without a start are kept with nulls.
    """
    from pyspark.sql import Window

    from fundlake.operators.joins import asof_lookback as lookback

    w = _wh(spark, root)
    p = w.params
    s = w.nav_series().withColumn("as_of", F.max("date").over(Window.partitionBy("scheme_code")))
    years = F.explode(F.array(*[F.lit(y) for y, _ in p.history_gates])).alias("years")
    s = s.select("scheme_code", "date", "nav", "as_of", years)
    s = s.withColumn("target", F.add_months("as_of", -12 * F.col("years")))
    tol = p.lookback_tolerance_days
    near = (F.col("date") >= F.date_sub("target", tol)) & (F.col("date") <= F.date_add("target", tol))
    agg = s.groupBy("scheme_code", "as_of", "years", "target").agg(
        lookback(F.col("nav"), F.col("date"), F.col("target"), tol).alias("start_nav"),
        F.coalesce(F.max(F.when(near & (F.col("date") <= F.col("target")), F.col("date"))),
                   F.min(F.when(near & (F.col("date") > F.col("target")), F.col("date")))).alias("start_date"))
    return agg.select("scheme_code", "as_of", F.col("years").cast("int").alias("years"), "target",
                      "start_date", "start_nav")


def asof_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's latest NAV on or before the last NAV-fact date, however old."""
    w = _wh(spark, root)
    as_of = views.default_as_of(w.fact_nav_wide, None)
    latest = views.latest_nav_price(w.fact_nav_wide, as_of)
    dates = w.fact_nav_wide.where(F.col("date") <= as_of).groupBy("scheme_code").agg(
        F.max("date").alias("nav_date"))
    return latest.join(dates, "scheme_code").select("scheme_code", "nav_date", "nav_price")


def txn_hash(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned transaction of a known type with its content hash (repeats keep equal hashes)."""
    from fundlake.functions.money import txn_hash as content_hash

    t = _wh(spark, root).clean_transactions.where(F.col("transaction_type") != "Unknown")
    return t.select("investor_id", "scheme_code", "transaction_date", "amount", "transaction_type", "batch_date",
                    content_hash(F.col("investor_id"), F.col("scheme_code"), F.col("transaction_date"),
                                 F.col("amount"), F.col("transaction_type")).alias("transaction_hash"))


def add_column(spark: SparkSession, root: str) -> DataFrame:
    """Add a missing nullable column to a stored table, idempotently.

    The returns fact is stored without its ``alpha`` column, then the
    column is added twice; the second addition changes nothing.  Stored rows are null in the new column, and
    their files stay as they are.  Returns the stored table.
    """
    from fundlake.operators.merge import add_table_columns

    full = _wh(spark, root).fund_metrics.select("scheme_code", "as_of", *METRIC_COLUMNS)
    path = f"{_new_store_root(spark, 'add-column')}/fact_returns"
    full.drop("alpha").write.parquet(path)
    name = f"returns_{hashlib.sha1(path.encode()).hexdigest()[:12]}"
    spark.catalog.createTable(name, path)
    for _ in range(2):
        add_table_columns(spark, name, full.schema)
    return spark.table(name).select(*full.columns)


# ---- analyses ------------------------------------------------------------
def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """The spread of every fund's rolling 1, 3 and 5-year returns and how often they beat the benchmark's.

    The rolling returns themselves are written as a table of the landing folder's warehouse.
    """
    w = _wh(spark, root)
    return rolling.rolling_summary(w.rolling_returns, w.params.benchmark)


def investor_returns(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every investor's money in and out, market value, gain and money-weighted yearly return."""
    w = _wh(spark, root)
    day = views.default_as_of(w.fact_nav_wide, as_of)
    return investors.investor_returns(w.fact_transactions, views.latest_nav_price(w.fact_nav_wide, day), day)


def sip_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many investors of each starting month still pay their plans in every later month."""
    return investors.sip_retention(_wh(spark, root).fact_transactions)


def kpi_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The headline measures by fund house, category and investor attribute, beside the overall figures."""
    w = _wh(spark, root)
    holdings = views.investor_holdings(w.fact_sip, w.fact_nav_wide, views.default_as_of(w.fact_nav_wide, None))
    return investors.kpi_breakdown(w.fact_transactions, holdings, w.feed_labels, w.dim_investor, w.feed_fund_metrics)


def feed_category_aum(spark: SparkSession, root: str) -> DataFrame:
    """Assets under management of the feed schemes by category at every month end."""
    w = _wh(spark, root)
    return views.feed_category_aum(views.monthly_aum(w.fact_sip, w.fact_nav_wide), w.feed_labels)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every input row of the NAV and transaction loads; rejected rows are written with their reasons."""
    w = _wh(spark, root)
    candidates = written(w.txn_candidates, "transactions")
    rejected = written(facts.rejected_transactions(candidates).where("reason != 'duplicate'"), "rejected-transactions")
    return facts.load_audit(w.accepted_navs, written(w.rejected_nav, "rejected-navs"), candidates.where("reason is null"), rejected)


def nightly_metrics_update(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every metric that the newest delivery of prices changed, with its old and new value and date.

    The delivery is the newest feed file and the history chunks and quotes fetched last. The metrics of everything landed before
    are stored first, in a folder of their own unless ``store_root`` names one; then the delivery is applied to them.
    """
    from fundlake.plans.nightly import start_metrics, update_metrics

    w = _wh(spark, root)
    landed_on = {"feed_lines": F.col("feed_date"), "feed_nav": F.to_date("fetch_timestamp"), "price_quotes": F.to_date("fetch_timestamp")}
    before, delivery = ({"quote_tickers": w.tickers} for _ in range(2))
    for name, day in landed_on.items():
        newest = w.raw(name).agg(F.max(day)).first()[0]
        before[name], delivery[name] = w.raw(name).where(day < F.lit(newest)), w.raw(name).where(day == F.lit(newest))
    store = StarStore(spark, store_root or _new_store_root(spark, "nightly"))
    start_metrics(store, Warehouse.of(spark, before, w.params))
    return update_metrics(store, Warehouse.of(spark, delivery, w.params))


def nav_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every fund's NAV 30, 60 and 90 days ahead with intervals, and the same from 90 days ago for comparison.

    The fitted models are written as a table, from which the forecasts are made.
    """
    series = _wh(spark, root).fact_nav_wide
    return forecast.forecast_navs(written(forecast.fit_walks(series), "forecast-models"), series)


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a fund stood below its earlier peak, with its depth and the time to recover."""
    return fund_history.drawdown_episodes(_wh(spark, root).fact_nav_wide)


def benchmark_tracking(spark: SparkSession, root: str) -> DataFrame:
    """How closely every fund followed the benchmark in its last year, and its share of rising and falling markets."""
    w = _wh(spark, root)
    return fund_history.benchmark_tracking(w.fact_nav_wide, w.params)


def capital_gains(spark: SparkSession, root: str) -> DataFrame:
    """Realised gains of every investor for their tax statement, first in, first out."""
    return tax_lots.capital_gains(_wh(spark, root).fact_transactions.drop("transaction_hash"))


def portfolio_simulation(spark: SparkSession, root: str) -> DataFrame:
    """The range of values of every investor's portfolio a year ahead and the chance of a loss."""
    w = _wh(spark, root)
    day = views.default_as_of(w.fact_nav_wide, None)
    returns = written(fund_history.window_returns(w.fact_nav_wide, w.params, day), "window-returns")
    return simulation.portfolio_simulation(views.investor_holdings(w.fact_sip, w.fact_nav_wide, day), returns, w.params)


def sip_churn(spark: SparkSession, root: str) -> DataFrame:
    """How likely every investor with a running monthly plan is to stop paying, and the same from three months ago with the outcome."""
    return churn.sip_churn(_wh(spark, root).fact_transactions)


def efficient_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The mixes of funds with the least risk at 21 levels of return; benchmarks and outlying prices are left out."""
    w = _wh(spark, root)
    navs = w.fact_nav_wide.where("not coalesce(is_outlier, false)")
    funds = w.dim_fund.where("not is_benchmark").select("scheme_code")
    returns = fund_history.window_returns(navs, w.params, views.default_as_of(navs, None)).join(funds, "scheme_code", "left_semi")
    return frontier.efficient_frontier(returns, w.params)
