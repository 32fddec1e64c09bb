"""Access to the landing folder, one Parquet dataset per landed source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("feed_lines", "feed_nav", "quote_tickers", "price_quotes",
                 "investor_attrs", "fund_txns")


class Landing:
    """Reads ``<root>/<name>.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class FrameLanding:
    """A landing whose tables are given DataFrames."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames
        self.root = "<frames>"

    def table(self, name: str) -> DataFrame:
        return self.frames[name]
