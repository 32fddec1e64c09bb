"""Merging of landed NAV history chunks (latest landed version wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import strip_ws

HISTORY_COLUMNS = ("scheme_code", "date", "nav", "scheme_name", "amc", "scheme_type",
                   "isin_div_payout", "isin_div_reinvestment", "fetch_timestamp")


def merge_history(chunks: DataFrame) -> DataFrame:
    """One row per (trimmed scheme_code, date): the greatest (chunk_id, row_pos).

    Expressed as an aggregate of a struct maximum, so partial aggregation
    collapses re-fetched copies before the shuffle and a hot scheme does not
    pin one task.  NAV 0 is kept; later loads reject it.
    """
    payload = F.struct(
        F.col("chunk_id"), F.col("row_pos"), F.col("nav"),
        strip_ws("scheme_name").alias("scheme_name"), strip_ws("amc").alias("amc"),
        strip_ws("scheme_type").alias("scheme_type"), F.col("isin_div_payout"),
        F.col("isin_div_reinvestment"), F.col("fetch_timestamp"),
    )
    merged = (chunks.select(strip_ws("scheme_code").alias("scheme_code"), "date", payload.alias("p"))
              .groupBy("scheme_code", "date").agg(F.max("p").alias("p")))
    return merged.select("scheme_code", "date", *[F.col(f"p.{c}").alias(c) for c in HISTORY_COLUMNS[2:]])
