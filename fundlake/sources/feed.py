"""Parsing of the sectioned NAV text feed.

A feed file is a sequence of lines: headers, category lines, fund-house
lines and ';'-separated data lines.  A data line belongs to the latest
category and fund house declared above it in the same file.

The "latest declaration above" is a forward fill over line order.  To keep
one huge file from landing in a single task, the fill is a two-level scan:
lines are cut into fixed-size blocks, each block reports its last category
and house, a small window over blocks carries them forward, and each line
then fills from its own block or the carried value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import strip_ws

FEED_COLUMNS = ("file_name", "line_no", "scheme_code", "isin_div_payout", "isin_div_reinvestment",
                "scheme_name", "nav", "date", "amc", "scheme_type")
# Date format of feed data lines; one- or two-digit day.
FEED_DATE_FORMAT = "d-MMM-yyyy"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Strip each line and mark it as category, house or data candidate."""
    text = strip_ws(F.col("line"))
    df = lines.select("file_name", "feed_date", "line_no", text.alias("text"))
    skip = (F.col("text") == "") | F.col("text").startswith("Scheme Code")
    is_cat = (~skip) & (F.col("text").contains("Schemes(")
                        | F.col("text").startswith("Open Ended")
                        | F.col("text").startswith("Close Ended"))
    is_house = (~skip) & (~is_cat) & (~F.col("text").contains(";"))
    is_data = (~skip) & (~is_cat) & (~is_house)
    return df.select(
        "file_name", "feed_date", "line_no", "text",
        F.when(is_cat, F.col("text")).alias("cat_decl"),
        F.when(is_house, F.col("text")).alias("house_decl"),
        is_data.alias("is_data"),
    )


def _forward_fill(df: DataFrame, block_lines: int) -> DataFrame:
    """Attach the latest category and house declared at or above each line.

    Lines are shuffled once by (file, block).  The running fill inside a
    block and the block's last declaration are computed on that same
    partitioning; only the per-block summary (one row per block of
    ``block_lines`` lines) is re-shuffled to carry declarations across
    blocks.  It is joined back on (file, block), the partitioning the lines
    already have, so only the summary side moves; it is not force-broadcast
    because its size grows with the number of files.
    """
    df = df.withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)))
    within = (Window.partitionBy("file_name", "block").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = df.select(
        "*",
        F.last("cat_decl", ignorenulls=True).over(within).alias("w_cat"),
        F.last("house_decl", ignorenulls=True).over(within).alias("w_house"),
    )
    summary = (filled.groupBy("file_name", "block")
               .agg(F.max_by("w_cat", "line_no").alias("b_cat"),
                    F.max_by("w_house", "line_no").alias("b_house")))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "file_name", "block",
        F.last("b_cat", ignorenulls=True).over(before).alias("carry_cat"),
        F.last("b_house", ignorenulls=True).over(before).alias("carry_house"),
    )
    out = filled.where("is_data").join(carry, ["file_name", "block"], "left")
    return out.select(
        "*",
        F.coalesce("w_cat", "carry_cat", F.lit("")).alias("scheme_type"),
        F.coalesce("w_house", "carry_house", F.lit("")).alias("amc"),
    )


def parse_feed(lines: DataFrame, block_lines: int = 4096, keep_feed_date: bool = False) -> DataFrame:
    """One typed row per valid data line of every feed file.

    Lines need ``file_name, feed_date, line_no, line``.  Data lines with
    fewer than six fields, an unparsable NAV or an unparsable date are
    dropped; repeated lines are kept.
    """
    df = _forward_fill(classify_lines(lines), block_lines)
    parts = F.split(F.col("text"), ";", -1)
    df = df.select("file_name", "feed_date", "line_no", "amc", "scheme_type",
                   parts.alias("f")).where(F.size("f") >= 6)

    def field(i):
        return strip_ws(F.col("f")[i])

    nav = field(4).try_cast("double")
    date = F.try_to_date(field(5), FEED_DATE_FORMAT)
    df = df.select(
        "file_name", "feed_date", "line_no",
        field(0).alias("scheme_code"),
        field(1).alias("isin_div_payout"),
        field(2).alias("isin_div_reinvestment"),
        field(3).alias("scheme_name"),
        nav.alias("nav"), date.alias("date"), "amc", "scheme_type",
    ).where(F.col("nav").isNotNull() & ~F.isnan("nav") & F.col("date").isNotNull())
    cols = list(FEED_COLUMNS) + (["feed_date"] if keep_feed_date else [])
    return df.select(*cols)


def latest_feed_lines(lines: DataFrame) -> DataFrame:
    """Lines of the file(s) with the greatest feed date.

    The greatest date is a scalar subquery; when no lines exist at all the
    job fails rather than returning an empty snapshot.
    """
    newest = lines.agg(F.max("feed_date").alias("newest")).select(
        F.when(F.col("newest").isNull(), F.raise_error(F.lit("no feed lines landed")))
        .otherwise(F.col("newest")).cast("date")).scalar()
    return lines.where(F.col("feed_date") == newest)
