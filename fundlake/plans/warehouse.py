"""The warehouse as one lazily built set of DataFrame plans.

``Warehouse(spark, landing_root)`` exposes every layer, from landed files
to metrics, as a cached property.  Nothing runs until a result is asked
for; each property is a plan built on the ones below it, so a query over
any layer is a single Catalyst plan that prunes columns and pushes filters
down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.config import BENCHMARK_SOURCE, FEED_SOURCE, FUND_SOURCES, Params
from fundlake.functions.text import strip_ws
from fundlake.session import run_dir
from fundlake.operators import cleaning, dimensions, facts, joins, metrics, rolling
from fundlake.sources.feed import latest_feed_lines, parse_feed
from fundlake.sources.history import merge_history
from fundlake.sources.landing import FrameLanding, Landing
from fundlake.sources.quotes import ingest_quotes


class Warehouse:
    """All layers of the fund warehouse over one landing folder."""

    def __init__(self, spark: SparkSession, landing_root: str, params: Params | None = None,
                 materialize: bool = True):
        self.spark = spark
        self.params = params or Params()
        self.landing = Landing(spark, landing_root)
        self.materialize = materialize
        self.written: list[str] = []

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame], params: Params | None = None) -> Warehouse:
        """A warehouse over given landed tables instead of a folder."""
        made = cls(spark, "<frames>", params)
        made.landing = FrameLanding(frames)
        return made

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a layer that several branches of later plans read.

        The layer is computed once and written as Parquet to a fresh folder
        below the shared folder (``spark.checkpoint.dir``); every plan built on
        it reads those files (with their statistics, column pruning and
        filter pushdown) instead of re-deriving the layer from the landed
        sources, and a lost executor does not force a recomputation.  Only
        layers with a high fan-out that are bounded by the market's size or
        already reduced are kept: parsed feed rows, merged history, the fund dimension, the
        NAV fact (scheme x trading day), the transaction fact and the metrics.
        """
        if not self.materialize:
            return df
        path = run_dir(self.spark, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def drop_written(self) -> None:
        """Delete the layer folders this warehouse wrote (call once its results are consumed)."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self.written:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.written.clear()

    def use_layer(self, name: str, df: DataFrame) -> None:
        """Replace one layer (e.g. by its published table); layers built later read it."""
        self.__dict__[name] = df
        for later in ("fact_nav", "_fact_nav_pair", "rejected_nav", "txn_candidates",
                      "fact_transactions_wide", "fact_transactions", "rejected_transactions", "fact_sip",
                      "daily_returns", "benchmark_align", "benchmark_series", "fund_metrics",
                      "feed_fund_metrics", "monthly_fund_metrics"):
            if later != name and later in self.__dict__ and name in ("dim_fund", "fact_nav_wide"):
                del self.__dict__[later]

    def with_params(self, **changes) -> "Warehouse":
        return Warehouse(self.spark, self.landing.root, self.params.with_(**changes), self.materialize)

    # ---- landed sources -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self.landing.table(name)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.raw("feed_lines")

    @cached_property
    def feed_rows_dated(self) -> DataFrame:
        """Parsed feed rows with their feed date (for snapshots)."""
        return self._keep(parse_feed(self.feed_lines, self.params.feed_block_lines, keep_feed_date=True),
                          "feed-rows")

    @cached_property
    def feed_rows(self) -> DataFrame:
        return self.feed_rows_dated.drop("feed_date")

    @cached_property
    def latest_feed_rows(self) -> DataFrame:
        return parse_feed(latest_feed_lines(self.feed_lines), self.params.feed_block_lines)

    @cached_property
    def history(self) -> DataFrame:
        return self._keep(merge_history(self.raw("feed_nav")), "history")

    @cached_property
    def tickers(self) -> DataFrame:
        return self.raw("quote_tickers")

    @cached_property
    def quotes(self) -> DataFrame:
        return ingest_quotes(self.raw("price_quotes"), self.tickers)

    # ---- cleaned --------------------------------------------------------
    @cached_property
    def quotes_trimmed(self) -> DataFrame:
        """Ingested quotes on local trade dates, unsettled last rows dropped."""
        df = cleaning.drop_trailing_null(self.quotes, "close", "ticker", "date")
        return cleaning.local_trade_date(df, "date", self.params.local_tz)

    @cached_property
    def clean_quotes(self) -> DataFrame:
        return cleaning.clean_quotes(self.quotes, self.params.local_tz, self.params.z_threshold)

    @cached_property
    def clean_feed_wide(self) -> DataFrame:
        """Cleaned feed rows in the unified layout plus file name and line number."""
        df = cleaning.flag_outliers(self.feed_rows, "nav", "scheme_code", self.params.z_threshold)
        df = cleaning.not_null_gate(df, cols=("scheme_code", "date", "nav"), label="feed")
        return cleaning.unify_feed(df, keep=("file_name", "line_no"))

    @cached_property
    def clean_feed(self) -> DataFrame:
        return self.clean_feed_wide.select(*cleaning.UNIFIED_NAV_COLUMNS)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("fund_txns"))

    # ---- dimensions -----------------------------------------------------
    @cached_property
    def calendar(self):
        return (self.params.calendar_start, self.params.calendar_end)

    @cached_property
    def dim_date(self) -> DataFrame:
        p = self.params
        return dimensions.dim_date(self.spark, p.calendar_start, p.calendar_end, p.fiscal_year_start_month)

    @cached_property
    def dim_amc(self) -> DataFrame:
        return dimensions.dim_amc(self.feed_rows, self.history)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.dim_category(self.feed_rows, self.history)

    @cached_property
    def dim_fund(self) -> DataFrame:
        return self._keep(dimensions.dim_fund(self.feed_rows, self.history, self.tickers), "dim-fund")

    @cached_property
    def dim_investor(self) -> DataFrame:
        return dimensions.dim_investor(self.clean_transactions, self.raw("investor_attrs"),
                                       buckets=self.params.key_buckets)

    @cached_property
    def feed_labels(self) -> DataFrame:
        """The fund house and category of every feed scheme: of each the latest text that isn't empty."""
        return dimensions.feed_labels(self.feed_rows, self.history)

    # ---- facts ----------------------------------------------------------
    @cached_property
    def nav_input(self) -> DataFrame:
        return facts.nav_fact_input(self.clean_quotes, self.clean_feed_wide, self.history)

    @cached_property
    def _fact_nav_pair(self):
        self.nav_counts = Observation("nav rows")
        return facts.fact_nav_rows(self.nav_input, self.dim_fund, self.calendar, self.nav_counts)

    @property
    def fact_nav_rows(self) -> DataFrame:
        """NAV facts with their trade date, as a plan for a single reader."""
        return self._fact_nav_pair[0]

    @cached_property
    def fact_nav_wide(self) -> DataFrame:
        """NAV facts with the trade date kept beside the integer date key."""
        return self._keep(self.fact_nav_rows, "fact-nav")

    @property
    def judged_prices(self) -> DataFrame:
        """Every cleaned quote and feed price, from which the outliers of a series follow."""
        quotes = self.quotes_trimmed.select(
            F.col("ticker").alias("scheme_code"), F.lit(facts.QUOTE_RANK).alias("source_rank"), "date",
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("close").alias("price"))
        return quotes.unionByName(self.feed_rows.select(
            "scheme_code", F.lit(facts.FEED_RANK).alias("source_rank"), "date", "file_name", "line_no", F.col("nav").alias("price")))

    @cached_property
    def fact_nav(self) -> DataFrame:
        return self.fact_nav_wide.select(*facts.FACT_NAV_COLUMNS)

    @cached_property
    def rejected_nav(self) -> DataFrame:
        return self._fact_nav_pair[1]

    @property
    def accepted_navs(self) -> DataFrame:
        """Input rows of the NAV fact that pass every rule, before one is kept for each scheme and day."""
        return facts.judged_navs(self.nav_input, self.dim_fund, self.calendar).where("reason is null")

    @cached_property
    def txn_candidates(self) -> DataFrame:
        return facts.transaction_candidates(self.raw("fund_txns"), self.dim_fund, self.calendar)

    @cached_property
    def fact_transactions_wide(self) -> DataFrame:
        typed = self._keep(facts.typed_only(self.txn_candidates), "typed-transactions")
        return facts.with_hash(self._keep(facts.fact_transactions(typed), "fact-transactions"))

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return self.fact_transactions_wide.drop("first_batch_date")

    @cached_property
    def rejected_transactions(self) -> DataFrame:
        return facts.rejected_transactions(self.txn_candidates)

    @cached_property
    def fact_sip(self) -> DataFrame:
        return facts.fact_sip(self.fact_transactions)

    # ---- series and metrics ---------------------------------------------
    @cached_property
    def quoted_series(self) -> DataFrame:
        """The NAV series of all quoted funds, built from their quotes alone.

        The feeds tell only whether a ticker is also the code of one of their schemes, which then goes before the ticker.
        """
        lines = self.feed_lines.select(strip_ws(F.split_part("line", F.lit(";"), F.lit(1))).alias("scheme_code"))
        codes = self.raw("feed_nav").select(strip_ws("scheme_code").alias("scheme_code")).unionByName(lines)
        funds = self.tickers.select(F.col("ticker").alias("scheme_code"), "source", (F.col("source") == BENCHMARK_SOURCE).alias("is_benchmark"))
        funds = funds.join(codes, "scheme_code", "left_anti")
        navs = facts.fact_nav_rows(facts.quote_input(self.clean_quotes), funds, self.calendar)[0]
        return self._keep(joins.nav_series(navs, funds, self.params.quote_sources), "quoted-series")

    def nav_series(self, sources=None, codes=None) -> DataFrame:
        """NAV series of the funds of some sources. Quoted funds don't need the NAV fact of the whole market."""
        sources = sources or self.params.metric_sources
        codes = codes if codes is not None else self.params.fund_codes
        if "fact_nav_wide" in self.__dict__ or not set(sources) <= set(self.params.quote_sources):
            return joins.nav_series(self.fact_nav_wide, self.dim_fund, sources, codes)
        series = self.quoted_series.where(F.col("source").isin(*sources))
        return series.where(F.col("scheme_code").isin(*codes)) if codes else series

    @cached_property
    def daily_returns(self) -> DataFrame:
        return joins.daily_returns(self.nav_series())

    @cached_property
    def benchmark_align(self) -> DataFrame:
        return joins.benchmark_align(self.daily_returns, self.params.benchmark)

    @cached_property
    def rolling_returns(self) -> DataFrame:
        """The rolling return of every fund of any source, date and horizon, written as a table."""
        series = self.fact_nav_wide.select("scheme_code", "date", "nav")
        return self._keep(rolling.rolling_returns(series, self.params), "rolling-returns")

    @cached_property
    def benchmark_series(self) -> DataFrame:
        """The benchmark's own series, taken before any fund or source filter."""
        return self.nav_series(self.params.quote_sources, [self.params.benchmark])

    def metrics_for(self, sources=None, codes=None) -> DataFrame:
        series = self.nav_series(sources, codes)
        return metrics.fund_metrics(series, self.params, self.benchmark_series)

    @cached_property
    def fund_metrics(self) -> DataFrame:
        return self._keep(self.metrics_for(), "fund-metrics")

    @cached_property
    def feed_fund_metrics(self) -> DataFrame:
        return self._keep(self.metrics_for(sources=(FEED_SOURCE,)), "feed-fund-metrics")

    @cached_property
    def monthly_fund_metrics(self) -> DataFrame:
        """Metrics of every fund (all sources) at every calendar month end of its history."""
        series = self.nav_series(sources=FUND_SOURCES)
        return metrics.month_end_metrics(series, self.params, self.benchmark_series)
