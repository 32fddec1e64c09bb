"""Repeatable loads of the star schema into stored Parquet tables.

A load merges the newly built rows into each stored table:

* dimensions are upserted by their natural key, keeping stored surrogate
  keys and giving new natural keys numbers above the stored maximum;
* the fund dimension never changes a stored fund's source, benchmark flag
  or inception date;
* the NAV, SIP and returns facts are upserted by their keys (later loads
  overwrite values, nothing is deleted);
* transaction facts are insert-only by content hash.

Dimensions are stored before facts, and the facts are built from the stored dimensions. Each merge can be run again, so a load
that failed anywhere is completed by running it once more.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS
from fundlake.operators import dimensions, facts, merge, quality
from fundlake.operators.checks import metric_bounds
from fundlake.plans.warehouse import Warehouse
from fundlake.session import written

log = logging.getLogger("fundlake.loads")

TABLES = ("dim_date", "dim_amc", "dim_category", "dim_fund", "dim_investor",
          "fact_nav", "fact_transactions", "fact_sip", "fact_returns")
# Natural keys of each stored table.
TABLE_KEYS = {
    "dim_date": ["date_key"],
    "dim_amc": ["amc_name"],
    "dim_category": ["raw_category"],
    "dim_fund": ["scheme_code"],
    "dim_investor": ["investor_id"],
    "fact_nav": ["scheme_code", "date_key"],
    "fact_sip": ["investor_id", "scheme_code", "month_start"],
    "fact_returns": ["scheme_code", "as_of"],
}
# Columns besides the natural key that an upsert never changes once stored.
FIXED_COLUMNS = {
    "dim_amc": ("amc_key",),
    "dim_category": ("category_key",),
    "dim_fund": ("fund_key", "source", "is_benchmark", "inception_date"),
    "dim_investor": ("investor_key",),
}


MONTH = "yyyyMM"
#: The month by which each fact is partitioned, so that a load rewrites only the months it touches. Dimensions are one partition.
PARTITIONS = {
    "fact_nav": lambda: F.floor(F.col("date_key") / 100),
    "nav_prices": lambda: F.date_format("date", MONTH),
    "fact_transactions": lambda: F.date_format("transaction_date", MONTH),
    "rejected_transactions": lambda: F.date_format("batch_date", MONTH),
    "fact_sip": lambda: F.date_format("month_start", MONTH),
    "fact_returns": lambda: F.date_format("as_of", MONTH),
}
#: Investors' holdings that every executor may hold: they take about 200 MB.
HOLDINGS_IN_MEMORY = 1_000_000
# What an entry of the stored prices is known by: feed lines may repeat a scheme's day, quotes don't.
PRICE_KEYS = ("scheme_code", "source_rank", "date", "file_name", "line_no")


class StarStore:
    """The warehouse tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, z_threshold: float = 5.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.z_threshold = z_threshold

    def _stored(self, table: str) -> DataFrame | None:
        stored = merge.stored_table(self.spark, f"{self.root}/{table}")
        return None if stored is None else stored.drop(merge.PART)

    def read(self, table: str) -> DataFrame | None:
        """A stored table, or None where it has never been written."""
        stored, derived = self._stored(table), {"fact_nav": self._flagged, "fact_transactions": facts.with_hash}
        return derived[table](stored) if table in derived and stored is not None else stored

    def _flagged(self, navs: DataFrame) -> DataFrame:
        """NAV facts with ``is_outlier``, judged by all stored prices of the series.

        Every new price moves the mean and deviation of its series and may change the flag of any older one. So the flag is
        not stored, and a fact loaded in daily steps has the flags of one loaded at once.
        """
        price = F.when(~F.isnan("price"), F.col("price"))
        series = self._stored("nav_prices").groupBy("scheme_code", "source_rank").agg(
            F.avg(price).alias("mean"), F.stddev_samp(price).alias("deviation"))
        z = F.try_divide(F.col("price") - F.col("mean"), F.col("deviation"))
        return (navs.join(series, ["scheme_code", "source_rank"], "left")
                .withColumn("is_outlier", F.coalesce(F.abs(z) > self.z_threshold, F.lit(False))).drop("mean", "deviation"))

    def counts(self) -> DataFrame:
        """Row count of every stored table (0 for a table never written)."""
        stored = {t: self._stored(t) for t in TABLES}
        none = self.spark.createDataFrame([], "x int")
        return quality.table_counts({t: none if df is None else df for t, df in stored.items()})

    def _merge(self, table: str, rows: DataFrame, combine, append: bool = False) -> None:
        part = PARTITIONS.get(table, lambda: F.lit(0))()
        merge.merge_parts(rows, f"{self.root}/{table}", part, combine, append)

    def _upsert(self, table: str, rows: DataFrame, update_cols=None) -> None:
        names = [*rows.columns, merge.PART]
        self._merge(table, rows, lambda stored, new: merge.upsert(stored, new, TABLE_KEYS[table], update_cols).select(*names))

    def load_dimension(self, table: str, w: Warehouse) -> DataFrame:
        """Merge the rows that ``w`` has for one dimension; returns the stored table.

        Natural keys already stored keep their surrogate keys.
        """
        stored = self.read(table)
        if table == "dim_date":
            rows = w.dim_date
        elif table == "dim_amc":
            rows = dimensions.dim_amc(w.feed_rows, w.history, stored)
        elif table == "dim_category":
            rows = dimensions.dim_category(w.feed_rows, w.history, stored)
        elif table == "dim_fund":
            rows = dimensions.dim_fund(w.feed_rows, w.history, w.tickers, stored)
        else:
            rows = dimensions.dim_investor(w.clean_transactions, w.raw("investor_attrs"), stored, w.params.key_buckets)
        fixed = (*TABLE_KEYS[table], *FIXED_COLUMNS.get(table, ()))
        self._upsert(table, rows, [c for c in rows.columns if c not in fixed])
        return self.read(table)

    def load_nav(self, w: Warehouse) -> DataFrame:
        """Upsert the NAV facts of ``w`` and log how many input rows were loaded and dropped.

        The prices that outliers are judged by are stored before the facts.
        """
        def latest(stored: DataFrame, new: DataFrame) -> DataFrame:
            both = stored.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
            return both.groupBy(*PRICE_KEYS, merge.PART).agg(F.max_by("price", "new").alias("price"))

        self._merge("nav_prices", w.judged_prices, latest)
        columns = [c for c in facts.FACT_NAV_COLUMNS if c != "is_outlier"]
        self._merge("fact_nav", w.fact_nav_rows.select(*columns, "source_rank", "price"), facts.newest_by_precedence)
        log.info("fact_nav: input rows %s", w.nav_counts.get)
        return self.read("fact_nav")

    def load_transactions(self, w: Warehouse) -> DataFrame:
        """Insert the transactions not stored yet; rejected rows go to a quarantine table with their reasons.

        Running a load again replaces the quarantined rows of its landing days.
        """
        landed = written(w.txn_candidates.drop("transaction_hash"), "transactions")
        repeated = facts.repeated_marks(landed)

        def unseen(stored: DataFrame, new: DataFrame) -> DataFrame:
            # A hash includes the date, so its stored copy is in the same month.
            return facts.with_hash(new).join(facts.with_hash(stored).select("transaction_hash"), "transaction_hash", "left_anti").select(*new.columns)

        def quarantined(stored: DataFrame, new: DataFrame) -> DataFrame:
            days = landed.select("batch_date").distinct()
            return stored.join(days, "batch_date", "left_anti").select(*new.columns).unionByName(new)

        self._merge("fact_transactions", facts.fact_transactions(landed, repeated).drop("first_batch_date"), unseen, append=True)
        self._merge("rejected_transactions", facts.rejected_transactions(landed, repeated), quarantined)
        return self.read("fact_transactions")

    def load_sip(self, transactions: DataFrame, added: DataFrame | None = None) -> DataFrame:
        """Upsert the monthly SIP rows of ``transactions``, which hold all those of their investors and funds.

        With ``added``, transactions new since the last load, only what they change is upserted: the rows of their investors
        and funds from the month of the first new transaction on. A late transaction thus corrects later months.
        """
        if added is None:
            self._upsert("fact_sip", facts.fact_sip(transactions))
            return self.read("fact_sip")
        pair = ["investor_id", "scheme_code"]
        first = added.groupBy(*pair).agg(F.trunc(F.min("transaction_date"), "month").alias("__first"))
        first = written(first, "changed-holdings")
        # A day's delivery touches few holdings; with these in every task the stored transactions aren't shuffled.
        first = F.broadcast(first) if first.count() <= HOLDINGS_IN_MEMORY else first
        rows = facts.fact_sip(transactions.join(first, pair, "left_semi"))
        self._upsert("fact_sip", rows.join(first, pair).where("month_start >= __first").select(*rows.columns))
        return self.read("fact_sip")

    def load_metrics(self, metrics: DataFrame, columns=METRIC_COLUMNS) -> None:
        """Write only ``columns`` of the returns fact; values out of range are logged, not refused.

        An incoming null overwrites; other columns of stored rows keep their values.
        """
        rows = merge.add_missing_columns(metrics.select("scheme_code", "as_of", *columns), metrics.schema)
        self._upsert("fact_returns", rows.select(*metrics.columns), list(columns))
        odd = metric_bounds(self.spark, metrics).where(
            (F.col("status") == "warning") & F.col("metric").isin(*columns)).count()
        if odd:
            log.warning("fact_returns: %d metric values out of range", odd)

    def load(self, w: Warehouse, metrics: bool = True) -> DataFrame:
        """Load the warehouse's layers into the store; returns the table counts."""
        for table in ("dim_date", "dim_amc", "dim_category", "dim_investor"):
            self.load_dimension(table, w)
        # Facts are built against the published fund dimension.
        w.use_layer("dim_fund", self.load_dimension("dim_fund", w))
        self.load_nav(w)
        first = self._stored("fact_sip") is None
        self.load_sip(self.load_transactions(w), None if first else w.txn_candidates.where("reason is null"))
        if metrics:
            w.use_layer("fact_nav_wide", self.dated_navs())
            self.load_metrics(w.fund_metrics)
        return self.counts()

    def dated_navs(self, months: list[int] | None = None) -> DataFrame:
        """The stored NAV facts with their date, without outlier flags; of some months (like 202401) only these are read."""
        stored = merge.stored_table(self.spark, f"{self.root}/fact_nav")
        stored = stored if months is None else stored.where(F.col(merge.PART).isin(months))
        return stored.drop(merge.PART).withColumn("date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))

    def replace_rows(self, table: str, rows: DataFrame, key: str) -> None:
        """Put ``rows`` in the place of those with the same ``key`` in a table of one partition."""
        self._merge(table, rows, lambda stored, new: stored.join(new.select(key), key, "left_anti").select(*new.columns).unionByName(new))
