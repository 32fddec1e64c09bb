"""Ingest of landed exchange quotes joined to the ticker list."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
                 "dividends", "stock_splits", "fund_name", "source", "fetch_timestamp")


def snake_case(name: str) -> str:
    """'Adj Close' -> 'adj_close', 'Stock Splits' -> 'stock_splits'."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip())
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    return s.strip("_").lower()


def ingest_quotes(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """One raw quote row per (ticker, date instant): the latest fetch.

    Column names are snake-cased; quotes for unknown tickers are dropped.
    The ticker list is small (one row per listed ticker) but it is not
    force-broadcast; adaptive execution picks the join from its real size.
    """
    quotes = quotes.toDF(*[snake_case(c) for c in quotes.columns])
    tickers = tickers.toDF(*[snake_case(c) for c in tickers.columns]).select("ticker", "source")
    value_cols = [c for c in QUOTE_COLUMNS if c not in ("ticker", "date", "source", "fetch_timestamp")]
    latest = (quotes.groupBy("ticker", "date")
              .agg(F.max(F.struct("fetch_timestamp", *value_cols)).alias("q")))
    joined = latest.join(tickers, "ticker", "inner")
    return joined.select(
        "ticker", "date", *[F.col(f"q.{c}").alias(c) for c in value_cols if c != "fund_name"],
        F.col("q.fund_name").alias("fund_name"), "source",
        F.col("q.fetch_timestamp").alias("fetch_timestamp"),
    ).select(*QUOTE_COLUMNS)
