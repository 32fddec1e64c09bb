"""Which investors will stop paying their monthly plans, learned from those who did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import written

#: Months without a payment after which an investor has stopped.
GONE_MONTHS = 3
#: Months whose investors a model learns from, the last ones with a known outcome.
TRAINING_MONTHS = 12
#: Months before an origin from which its features are taken, all but the time since the first payment.
LOOK_BACK = 6
FEATURES = ("one_fund", "log_funds", "log_amount", "paid_months", "log_tenure", "fewer_funds", "redeemed")


def monthly_payments(transactions: DataFrame) -> DataFrame:
    """SIP funds and amount and the redemptions of every investor and month with any of these.

    Rows are dealt by investor and month once, which serves both sums and spreads a very active investor over many tasks.
    """
    sip, redeemed = F.col("transaction_type") == "SIP", F.col("transaction_type") == "Redemption"
    rows = transactions.select("investor_id", "scheme_code", F.trunc("transaction_date", "month").cast("date").alias("month"),
                               F.when(sip, F.col("amount")).alias("amount"), redeemed.alias("redeemed"))
    by_fund = rows.repartition("investor_id", "month").groupBy("investor_id", "scheme_code", "month").agg(
        F.sum("amount").alias("amount"), F.count_if("redeemed").alias("redemptions"))
    return by_fund.groupBy("investor_id", "month").agg(
        F.count("amount").alias("funds"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"), F.sum("redemptions").alias("redemptions"))


def payers_at(months: DataFrame, origins: list[dt.date]) -> DataFrame:
    """Investors who paid a plan in the month before each origin: features from before it, and whether they then ``churned``."""
    ago = F.months_between("origin", "month").cast("int")  # 1 is the month before the origin
    sip, last = F.col("funds") > 0, ago == 1
    # Of months longer ago than the features look back, only the first payment counts.
    first = F.min(F.when(sip, F.col("month"))).over(Window.partitionBy("investor_id"))
    near = F.filter(F.array(*[F.lit(o) for o in origins]), lambda o: F.months_between(o, "month").between(1 - GONE_MONTHS, LOOK_BACK))
    rows = months.withColumn("first", first).select("*", F.explode(near).alias("origin"))
    found = rows.groupBy("origin", "investor_id").agg(
        F.coalesce(F.sum(F.when(last, F.col("funds"))), F.lit(0)).alias("funds"),
        F.coalesce(F.sum(F.when(ago == 2, F.col("funds"))), F.lit(0)).alias("earlier"),
        F.sum(F.when(last, F.col("amount"))).alias("amount"), F.count_if(sip & ago.between(1, LOOK_BACK)).alias("paid_months"),
        F.max(F.months_between("origin", "first").cast("int")).alias("tenure"), F.coalesce(F.sum(F.when(ago.between(1, 3), F.col("redemptions"))), F.lit(0)).alias("redemptions"),
        (F.count_if(sip & ago.between(1 - GONE_MONTHS, 0)) == 0).alias("churned"))
    return found.where("funds > 0").select(
        "origin", "investor_id", "churned", (F.col("funds") == 1).cast("double").alias("one_fund"), F.log("funds").alias("log_funds"),
        F.log1p("amount").alias("log_amount"), F.col("paid_months").cast("double").alias("paid_months"), F.log("tenure").alias("log_tenure"),
        (F.col("funds") < F.col("earlier")).cast("double").alias("fewer_funds"), (F.col("redemptions") > 0).cast("double").alias("redeemed"))


def month_shift(day: dt.date, months: int) -> dt.date:
    """The first day of the month some months later."""
    at = day.year * 12 + day.month - 1 + months
    return dt.date(at // 12, at % 12 + 1, 1)


def rated(weights: list[float], intercept: float) -> Column:
    """The probability that a logistic model gives to a row of features."""
    return 1 / (1 + F.exp(-sum((F.lit(w) * F.col(c) for w, c in zip(weights, FEATURES, strict=True)), F.lit(intercept))))


def sip_churn(transactions: DataFrame) -> DataFrame:
    """``churn_probability`` of every investor with a running plan, now and three months ago.

    Now is the first day after the last month with a transaction. For the earlier origin ``churned`` tells what happened; later
    it is null. Each origin has a model of its own, learned from investors whose three months had passed by then. Without any,
    the probability is 0.5.
    """
    last = transactions.agg(F.trunc(F.max("transaction_date"), "month").cast("date")).first()[0]
    now = month_shift(last or dt.date(1970, 1, 1), 1)
    known = {origin: [month_shift(origin, -GONE_MONTHS - back) for back in range(TRAINING_MONTHS)] for origin in (now, month_shift(now, -GONE_MONTHS))}
    payers = written(payers_at(monthly_payments(transactions), sorted({*known, *sum(known.values(), [])})), "payers")
    parts = []
    for origin, before in known.items():
        past = payers.where(F.col("origin").isin(before)).select(*FEATURES, F.col("churned").cast("double").alias("label"))
        chance = F.lit(0.5)
        if not past.isEmpty():
            model = LogisticRegression(regParam=1e-4).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past))
            chance = rated(model.coefficients.toArray().tolist(), float(model.intercept))
        parts.append(payers.where(F.col("origin") == F.lit(origin)).select(
            "origin", "investor_id", chance.alias("churn_probability"), F.when(F.lit(origin != now), F.col("churned")).alias("churned")))
    return parts[0].unionByName(parts[1])
