"""Dated snapshots: one partition a date, which a rerun of that date replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.merge import stored_table, write_parts

SNAPSHOT_COLUMN = "snapshot_date"


def write_snapshot(df: DataFrame, path: str, snapshot: dt.date | None = None,
                   partition_col: str = SNAPSHOT_COLUMN) -> DataFrame:
    """Write ``df`` into the partition(s) of ``partition_col``, replacing them; returns the written rows.

    ``snapshot`` stamps every row with one date; without it the rows must
    already carry ``partition_col`` (e.g. one partition per feed date).
    Rows of one date need not be dealt out by it and are written where they are.
    """
    if snapshot is None:
        dates = [r[0] for r in df.select(partition_col).distinct().collect()]  # one a feed day
        write_parts(df, path, partition_col)
    else:
        df, dates = df.withColumn(partition_col, F.lit(snapshot)), [snapshot]
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(partition_col).isin(dates))


def latest_snapshot(spark: SparkSession, path: str, partition_col: str = SNAPSHOT_COLUMN) -> DataFrame:
    """Rows of the newest partition only; the other partitions are not read."""
    snapshots = stored_table(spark, path)
    if snapshots is None:
        raise FileNotFoundError(f"no snapshot under {path}")
    newest = snapshots.agg(F.max(partition_col)).first()[0]
    return snapshots.where(F.col(partition_col) == newest)


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Parquet when the name ends in .parquet, otherwise CSV with a header (all text)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
