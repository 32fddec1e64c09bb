"""Projections, filters and cleaning of landed prices and transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from fundlake.config import FEED_SOURCE
from fundlake.functions.dates import local_date
from fundlake.functions.text import strip_ws, txn_type_canonical

UNIFIED_NAV_COLUMNS = ("ticker", "name", "date", "nav", "open", "high", "low", "volume", "source",
                       "amc", "category", "is_outlier", "fetch_timestamp")
CLEAN_TXN_COLUMNS = ("investor_id", "scheme_code", "transaction_date", "amount", "transaction_type",
                     "units", "nav_at_transaction", "batch_date")
REQUIRED_TXN_COLUMNS = ("investor_id", "scheme_code", "transaction_date", "amount",
                        "transaction_type", "units", "nav_at_transaction")
# Accepted transaction date texts: a date, optionally followed by a time. There is no year 0.
TXN_DATE_SHAPE = r"^(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
# A plain decimal number with an optional sign (no thousands separators).
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def local_trade_date(df: DataFrame, col: str = "date", tz: str = "Asia/Kolkata") -> DataFrame:
    """Replace an instant column by its calendar date in ``tz``; no-op if absent."""
    if col not in df.columns:
        return df
    dtype = df.schema[col].dataType
    if isinstance(dtype, TimestampType):
        return df.withColumn(col, local_date(F.col(col), tz))
    if isinstance(dtype, (TimestampNTZType,)):
        return df.withColumn(col, F.to_date(F.col(col)))
    if isinstance(dtype, DateType):
        return df
    return df.withColumn(col, F.to_date(F.col(col)))


def _with_group_stats(df: DataFrame, group_col: str, aggs: dict[str, Column]) -> DataFrame:
    """``df`` with per-group aggregates attached as columns.

    The aggregates are computed with partial aggregation (so a group holding
    a large share of the rows is reduced map-side, not gathered into one
    task) and joined back on the group key, null keys included; the stats
    side has one row per group and is broadcast by adaptive execution when
    small enough.
    """
    stats = df.groupBy(F.col(group_col).alias("__g")).agg(*[c.alias(n) for n, c in aggs.items()])
    out = df.join(stats, df[group_col].eqNullSafe(stats["__g"]), "left")
    return out.drop("__g")


def drop_trailing_null(df: DataFrame, value_col: str = "close", group_col: str = "ticker",
                       order_col: str = "date") -> DataFrame:
    """Drop each series' last row when its value is null (one row at most)."""
    df = _with_group_stats(df, group_col, {"__last": F.max(order_col)})
    return (df.where(~((F.col(order_col) == F.col("__last")) & F.col(value_col).isNull()))
            .drop("__last"))


def with_z_score(df: DataFrame, value_col: str, group_col: str, name: str = "z_score") -> DataFrame:
    """Add the per-series z-score (sample deviation); null when undefined or zero."""
    valid = F.when(F.col(value_col).isNotNull() & ~F.isnan(value_col), F.col(value_col))
    df = _with_group_stats(df, group_col, {"__mean": F.avg(valid), "__sd": F.stddev_samp(valid)})
    z = F.try_divide(F.col(value_col) - F.col("__mean"), F.when(F.col("__sd") != 0, F.col("__sd")))
    return df.withColumn(name, z).drop("__mean", "__sd")


def flag_outliers(df: DataFrame, value_col: str = "nav", group_col: str = "ticker",
                  z_threshold: float = 5.0) -> DataFrame:
    """Add ``is_outlier``: abs(z) above the threshold; false when z is undefined."""
    cols = df.columns
    scored = with_z_score(df, value_col, group_col, "__z")
    flag = F.coalesce(F.abs(F.col("__z")) > F.lit(z_threshold), F.lit(False))
    return scored.select(*cols, flag.alias("is_outlier"))


def unify_quotes(df: DataFrame) -> DataFrame:
    """Ingested quotes in the unified NAV layout: close (not adj_close) is the NAV."""
    return df.select(
        "ticker", F.col("fund_name").alias("name"), "date", F.col("close").alias("nav"),
        "open", "high", "low", "volume", "source",
        F.lit(None).cast("string").alias("amc"), F.lit(None).cast("string").alias("category"),
        "is_outlier", "fetch_timestamp")


def unify_feed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed feed rows in the unified NAV layout, price columns null."""
    return df.select(
        F.col("scheme_code").alias("ticker"), F.col("scheme_name").alias("name"), "date", "nav",
        F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("long").alias("volume"),
        F.lit(FEED_SOURCE).alias("source"), "amc", F.col("scheme_type").alias("category"),
        "is_outlier", F.lit(None).cast("timestamp").alias("fetch_timestamp"), *keep)


def not_null_gate(df: DataFrame, cols=("ticker", "date", "nav"), label: str = "nav") -> DataFrame:
    """Fail the job at run time if any of ``cols`` is null.

    The check is a filter that reads all of ``cols``, so it also runs for results
    that use none of them, such as a count; the first null ends the job before
    any output is committed. Its use of row ids keeps the optimizer from moving it
    below the steps that still drop null rows.
    """
    passed = F.monotonically_increasing_id() >= 0
    for c in cols:
        failed = F.raise_error(F.lit(f"{label}: null {c} after cleaning")).cast("boolean")
        passed = F.when(F.col(c).isNull(), failed).otherwise(passed)
    return df.where(passed)


def clean_quotes(ingested: DataFrame, tz: str = "Asia/Kolkata", z_threshold: float = 5.0) -> DataFrame:
    """Ingested quotes -> trailing null dropped -> local trade date -> outliers -> unified, gated.

    A dropped last row has no close, so it counts in neither mean nor deviation: one aggregate per ticker serves
    both steps. The last row is found by its instant, as two instants may fall on one local date.
    """
    close = F.when(~F.isnan("close"), F.col("close"))
    df = _with_group_stats(ingested, "ticker", {"__last": F.max("date"), "__mean": F.avg(close), "__sd": F.stddev_samp(close)})
    df = df.where(~((F.col("date") == F.col("__last")) & F.col("close").isNull()))
    z = F.try_divide(F.col("close") - F.col("__mean"), F.when(F.col("__sd") != 0, F.col("__sd")))
    df = local_trade_date(df.withColumn("is_outlier", F.coalesce(F.abs(z) > z_threshold, F.lit(False))), "date", tz)
    return not_null_gate(unify_quotes(df), label="quotes")


def clean_feed(parsed: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Parsed feed rows -> per-scheme outliers -> unified layout, gated."""
    df = flag_outliers(parsed, "nav", "scheme_code", z_threshold)
    return not_null_gate(unify_feed(df), label="feed")


def parse_txn_date(c: Column) -> Column:
    """Timestamp from 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss'; impossible dates give null.

    The text's shape is checked first, as a cast would take many others too.
    """
    text = strip_ws(c)
    return F.when(text.rlike(TXN_DATE_SHAPE), text.try_cast("timestamp"))


def parse_amount(c: Column) -> Column:
    """A plain signed decimal number as double; anything else gives null."""
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Landed transactions with parsed, trimmed and canonical fields (no rows dropped)."""
    return raw.select(
        strip_ws("investor_id").alias("investor_id"),
        strip_ws("scheme_code").alias("scheme_code"),
        parse_txn_date(F.col("transaction_date")).alias("transaction_date"),
        parse_amount(F.col("amount")).alias("amount"),
        txn_type_canonical(F.col("transaction_type")).alias("transaction_type"),
        F.col("units").cast("double").alias("units"),
        F.col("nav_at_transaction").cast("double").alias("nav_at_transaction"),
        "batch_date",
        F.col("transaction_date").alias("raw_transaction_date"),
        F.col("amount").alias("raw_amount"),
        F.col("transaction_type").alias("raw_transaction_type"),
        F.col("investor_id").alias("raw_investor_id"),
        F.col("scheme_code").alias("raw_scheme_code"),
    )


def missing_field(df: DataFrame) -> Column:
    """True when investor, scheme, date or amount is missing after parsing."""
    return (F.col("investor_id").isNull() | (F.col("investor_id") == "")
            | F.col("scheme_code").isNull() | (F.col("scheme_code") == "")
            | F.col("transaction_date").isNull() | F.col("amount").isNull() | F.isnan("amount"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Parsed transactions without unusable rows; repeats are kept.

    Sorting by investor and date is left to the consumer: a global sort
    would cost a full shuffle and no later step depends on row order.
    The row id in the filter keeps the optimizer from moving it below the
    parsing, which would then be done again for every use of a field.
    """
    typed = typed_transactions(raw).withColumn("__row", F.monotonically_increasing_id())
    kept = typed.where((F.col("__row") >= 0) & ~missing_field(typed) & (F.col("amount") > 0))
    return kept.select(*CLEAN_TXN_COLUMNS)


def missing_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN and infinities become NULL in floating columns."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    targets = [c for c in (cols or df.columns) if c in floating]
    return df.select(*[
        F.when(~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.col(c)).alias(c)
        if c in targets else F.col(c) for c in df.columns])


def equity_scheme_pool(snapshot: DataFrame, min_matches: int = 30) -> DataFrame:
    """Equity schemes of a feed snapshot, or every scheme when fewer than ``min_matches`` are.

    The fallback decision is a scalar subquery (one count), evaluated once
    and inlined into the filter.
    """
    equity = F.lower(F.col("scheme_type")).contains("equity")
    n_equity = snapshot.agg(F.count_if(equity)).scalar()
    df = snapshot.where(equity | (n_equity < F.lit(min_matches)))
    df = df.where(F.col("scheme_code").isNotNull() & (F.col("scheme_code") != "") & (F.col("nav") > 0))
    return df.select("scheme_code", "scheme_name", "nav", "amc", "scheme_type")
