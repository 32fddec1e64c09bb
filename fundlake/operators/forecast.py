"""NAV forecasts 30, 60 and 90 days ahead with intervals, from a random walk with drift fitted to each fund."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import series_window

HORIZONS = (30, 60, 90)
BACK_DAYS = 90
MIN_ROWS = 200
#: How many standard deviations each side of the two intervals spans.
SPANS = {"80": 1.2816, "95": 1.96}


def fit_walks(series: DataFrame) -> DataFrame:
    """The fitted model of every fund at its last date and, for the back-test, at the date 90 days before.

    ``drift`` is the mean change of the logarithm of the NAV per day, drawn towards 0 the less it stands out from chance, and
    ``spread`` the deviation per root of a day over the last year. The spread comes from quantiles, which single wrong prices do
    not move. Each model sees only rows up to its ``origin``, and needs 200 of them.
    """
    w = series_window()
    change = F.log(F.col("nav") / F.lag("nav").over(w))
    rows = series.select("scheme_code", "date", F.col("nav").cast("double").alias("nav"))
    last = rows.groupBy("scheme_code").agg(F.max("date").alias("last"))
    rows = rows.withColumn("change", change).join(last, "scheme_code")
    origins = F.explode(F.array(F.col("last"), F.date_sub("last", BACK_DAYS))).alias("origin")
    seen = rows.select("scheme_code", "date", "nav", "change", "last", origins).where("date <= origin")
    recent = F.when(F.col("date") > F.date_sub("origin", 365), F.col("change"))
    fitted = seen.groupBy("scheme_code", "origin", (F.col("origin") < F.col("last")).alias("back_test")).agg(
        F.count("*").alias("n_rows"), F.max_by("nav", "date").alias("last_nav"), F.min_by("nav", "date").alias("first_nav"),
        F.date_diff(F.max("date"), F.min("date")).alias("days"), F.percentile(recent, F.array(F.lit(0.16), F.lit(0.84))).alias("q"))
    per_day = F.col("n_rows") / F.col("days")
    spread = (F.col("q")[1] - F.col("q")[0]) / 2 * F.sqrt(per_day)
    drift = F.log(F.col("last_nav") / F.col("first_nav")) / F.col("days")
    known = fitted.where(F.col("n_rows") >= MIN_ROWS).withColumn("spread", F.coalesce(spread, F.lit(0.0))).withColumn("drift", drift)
    signal = F.col("drift") * F.col("drift") * F.col("days")
    kept = F.coalesce(F.try_divide(signal, signal + F.col("spread") * F.col("spread")), F.lit(0.0))
    return known.select("scheme_code", "origin", "back_test", "n_rows", "last_nav", (F.col("drift") * kept).alias("drift"), "spread")


def forecast_navs(models: DataFrame, series: DataFrame) -> DataFrame:
    """A forecast with its 80% and 95% intervals for every model and horizon, beside the NAV that came true in back-tests."""
    ahead = models.select("*", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon_days"))
    ahead = ahead.withColumn("forecast_date", F.date_add("origin", F.col("horizon_days")))
    later = series.select("scheme_code", "date", F.col("nav").cast("double").alias("nav"))
    tested = ahead.where("back_test").select("scheme_code", "origin", "horizon_days", "forecast_date")
    actual = (tested.join(later, "scheme_code").where("date <= forecast_date")
              .groupBy("scheme_code", "origin", "horizon_days").agg(F.max_by("nav", "date").alias("actual_nav")))
    days = F.col("horizon_days")
    middle = F.col("last_nav") * F.exp(F.col("drift") * days)
    span = {name: F.exp(F.col("spread") * F.sqrt(days) * width) for name, width in SPANS.items()}
    return ahead.join(actual, ["scheme_code", "origin", "horizon_days"], "left").select(
        "scheme_code", "origin", "horizon_days", "forecast_date", middle.alias("nav_forecast"),
        *[c for name, s in span.items() for c in ((middle / s).alias(f"lower_{name}"), (middle * s).alias(f"upper_{name}"))], "actual_nav")
