"""Realised gains by tax lot: every redemption is matched to the oldest purchases of the same fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import financial_year
from fundlake.functions.money import txn_hash
from fundlake.operators.facts import with_hash

UNITS = "decimal(28,4)"


def capital_gains(transactions: DataFrame) -> DataFrame:
    """One row per sale and purchase that it takes units from, and one for units that no earlier purchase covers.

    On one date purchases come before sales. Rows without units above 0 are left out. The units that an investor ever bought
    of a fund are laid out on a line, oldest first. Each purchase takes a stretch of it, and so does each sale as far as it
    is covered; where two stretches overlap, the sale takes units from the purchase. Cutting the line at the ends of all
    stretches finds the overlaps in two sorted passes, without pairing sales with purchases.

    ``transactions`` without their hash are put in order by it after the shuffle and get it again at the end, as it would make
    the rows that are shuffled and sorted several times larger.
    """
    pair = ["investor_id", "scheme_code"]
    sale = F.col("transaction_type") == "Redemption"
    hashed = [c for c in ("transaction_hash",) if c in transactions.columns]
    rows = transactions.where("units > 0").select(
        *hashed, *pair, "transaction_date", "transaction_type", "amount", "units").repartition(*pair)
    rows = (rows if hashed else with_hash(rows)).select(
        *pair, sale.alias("is_sale"), "units", (F.col("transaction_hash") if hashed else F.unhex("transaction_hash")).alias("mark"),
        F.struct(*hashed, "transaction_date", "transaction_type", "amount", "units").alias("txn"))
    in_order = Window.partitionBy(*pair).orderBy("txn.transaction_date", "is_sale", "mark")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda of: F.sum(F.when(of, F.col("units")).otherwise(0)).over(so_far).cast(UNITS)
    # Units sold beyond those held are lost for good: their total is the most by which sales ever exceeded purchases.
    rows = rows.withColumn("bought", total(~F.col("is_sale"))).withColumn("sold", total(F.col("is_sale")))
    rows = rows.withColumn("missing", F.max(F.greatest(F.col("sold") - F.col("bought"), F.lit(0).cast(UNITS))).over(so_far))
    rows = rows.withColumn("uncovered", F.col("missing") - F.coalesce(F.lag("missing").over(in_order), F.lit(0)))

    ends = rows.where("not is_sale or units > uncovered").select(
        *pair, F.when(F.col("is_sale"), F.col("sold") - F.col("missing")).otherwise(F.col("bought")).cast(UNITS).alias("end"),
        F.when(F.col("is_sale"), F.col("txn")).alias("sale"), F.when(~F.col("is_sale"), F.col("txn")).alias("purchase"))
    backwards = Window.partitionBy(*pair).orderBy(F.desc("end"))
    from_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        *pair, (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("taken"),
        F.last("sale", ignorenulls=True).over(from_here).alias("sale"), F.last("purchase", ignorenulls=True).over(from_here).alias("purchase"))
    # Two stretches may end at the same point; the piece between these ends is empty.
    matched = pieces.where("taken > 0 and sale is not null")
    short = rows.where("is_sale and uncovered > 0").select(
        *pair, F.col("uncovered").alias("taken"), F.col("txn").alias("sale"), F.lit(None).cast(rows.schema["txn"].dataType).alias("purchase"))
    content = lambda txn: [*pair, *[f"{txn}.{c}" for c in ("transaction_date", "amount", "transaction_type")]]
    mark = lambda txn: F.col(f"{txn}.transaction_hash") if hashed else F.when(F.col(txn).isNotNull(), txn_hash(*map(F.col, content(txn))))
    part = lambda txn: F.col(f"{txn}.amount").cast("double") * F.col("taken").cast("double") / F.col(f"{txn}.units").cast("double")
    return matched.unionByName(short).select(
        *pair, mark("sale").alias("sale_hash"), mark("purchase").alias("purchase_hash"),
        F.col("sale.transaction_date").alias("sale_date"), F.col("purchase.transaction_date").alias("purchase_date"),
        F.date_diff("sale.transaction_date", "purchase.transaction_date").alias("holding_days"),
        financial_year(F.col("sale.transaction_date")).alias("financial_year"), F.col("taken").cast("decimal(18,4)").alias("units"),
        part("purchase").alias("cost"), part("sale").alias("proceeds"), (part("sale") - part("purchase")).alias("gain"))
