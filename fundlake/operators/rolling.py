"""Rolling returns: the yearly return over one, three and five years, seen from every date of a fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.operators.joins import series_window


def rolling_returns(series: DataFrame, p: Params) -> DataFrame:
    """``cagr`` in percent per ``scheme_code``, ``date`` and ``years``, where enough history and a start NAV exist.

    The start is the last NAV up to the same day N years before, at most the tolerance older, or else the first one after
    it within the tolerance. Instead of joining dates with dates, the wanted days are put among the NAV rows and each takes
    its nearest rows on both sides, which needs two passes over a fund's rows in order of date.
    """
    rows = series.select("scheme_code", "date", F.col("nav").cast("double").alias("nav"))
    known = rows.withColumn("n", F.row_number().over(series_window()))
    horizons = F.inline(F.array(*[F.struct(F.lit(y).alias("years"), F.lit(gate).alias("gate")) for y, gate in p.history_gates]))
    wanted = known.select("*", horizons).where("n >= gate")
    none = {"years": "int", "of": "date", "last": "double"}
    both = (rows.select("scheme_code", F.col("date").alias("day"), F.struct("date", "nav").alias("row"),
                        *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
            .unionByName(wanted.select("scheme_code", F.add_months("date", -12 * F.col("years")).alias("day"),
                                       F.lit(None).cast("struct<date:date,nav:double>").alias("row"), "years",
                                       F.col("date").alias("of"), F.col("nav").alias("last"))))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    is_wanted = F.col("years").isNotNull()
    up_to = Window.partitionBy("scheme_code").orderBy("day", is_wanted).rowsBetween(*so_far)
    after = Window.partitionBy("scheme_code").orderBy(F.desc("day"), F.desc(is_wanted)).rowsBetween(*so_far)
    found = (both.withColumn("before", F.last("row", ignorenulls=True).over(up_to))
             .withColumn("next", F.last("row", ignorenulls=True).over(after)).where(is_wanted))
    tolerance = p.lookback_tolerance_days
    start = F.coalesce(F.when(F.date_diff("day", "before.date") <= tolerance, F.col("before.nav")),
                       F.when(F.date_diff("next.date", "day") <= tolerance, F.col("next.nav")))
    cagr = (F.pow(F.col("last") / start, 1 / F.col("years")) - 1) * 100
    return found.select("scheme_code", F.col("of").alias("date"), "years", F.when(start > 0, cagr).alias("cagr")).where("cagr is not null")


def rolling_summary(rolling: DataFrame, benchmark: str) -> DataFrame:
    """Per fund and horizon the spread of its rolling returns, and how often they beat the benchmark's of the same date."""
    # The benchmark has a row a day and horizon at most, however many funds there are.
    bench = rolling.where(F.col("scheme_code") == benchmark).select("date", "years", F.col("cagr").alias("bench"))
    both = rolling.join(F.broadcast(bench), ["date", "years"], "left")
    c = F.col("cagr")
    return both.groupBy("scheme_code", "years").agg(
        F.count("*").alias("periods"), F.min(c).alias("min_cagr"), F.avg(c).alias("avg_cagr"), F.median(c).alias("median_cagr"),
        F.max(c).alias("max_cagr"), (F.avg((c > 0).cast("int")) * 100).alias("positive_pct"),
        (F.avg((c > F.col("bench")).cast("int")) * 100).alias("beat_benchmark_pct"))
