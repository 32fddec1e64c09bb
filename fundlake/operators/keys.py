"""Surrogate keys that survive reloads.

Existing keys are never changed; only natural keys not yet stored get a
new integer above the current maximum.  Three numbering strategies:

* ``ordered``: new keys follow the sort order of the natural key.  Used for
  dimensions whose size is bounded by the business domain (fund houses,
  categories), where one ordered numbering pass is cheap.
* ``ranged``: the same keys, but numbered in parallel, see
  :func:`numbered`.  Used for schemes.
* ``bucketed``: natural keys are hashed into a fixed number of buckets,
  numbered inside each bucket in parallel, and shifted by the sizes of the
  buckets before them.  Used for investors, whose count grows with the
  data; only a table of bucket sizes is ever numbered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import written


def numbered(rows: DataFrame, order: list[str], number: str) -> DataFrame:
    """``rows`` numbered from 1 in the order of some columns, without sorting them in one task.

    The rows are dealt to ranges of the order and written, so that every later step sees the same ranges. Each range is
    numbered on its own and shifted by the sizes of those before.
    """
    ranges = written(rows.repartitionByRange(*order).select("*", F.spark_partition_id().alias("__range")), "key-ranges")
    sizes = ranges.groupBy("__range").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__before"))  # at most one row per shuffle partition
    within = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (ranges.withColumn("__at", within).join(F.broadcast(offsets), "__range")
            .select(*rows.columns, (F.col("__before") + F.col("__at")).cast("long").alias(number)))


def _base_key(existing: DataFrame | None, key: str):
    if existing is None:
        return F.lit(0).cast("long")
    return F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("long")


def assign_keys(naturals: DataFrame, nat: str, key: str, existing: DataFrame | None = None,
                method: str = "ordered", buckets: int = 256) -> DataFrame:
    """``(key, nat)`` for every natural key: stored keys kept, new ones appended."""
    new = naturals.select(nat).where(F.col(nat).isNotNull()).distinct()
    if existing is not None:
        new = new.join(existing.select(nat), nat, "left_anti")
    base = _base_key(existing, key)
    if method == "ordered":
        made = new.select(nat, (base + F.row_number().over(Window.orderBy(nat))).alias(key))
    elif method == "ranged":
        made = numbered(new, [nat], key).withColumn(key, base + F.col(key))
    elif method == "bucketed":
        b = new.withColumn("__b", F.pmod(F.xxhash64(nat), F.lit(buckets)))
        b = b.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(nat)))
        sizes = b.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
        offsets = sizes.select(
            "__b",
            F.coalesce(F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("__off"))
        # At most `buckets` rows: a size-bounded broadcast.
        made = b.join(F.broadcast(offsets), "__b").select(
            nat, (base + F.col("__off") + F.col("__r")).cast("long").alias(key))
    else:
        raise ValueError(f"unknown key method {method!r}")
    if existing is None:
        return made.select(key, nat)
    return existing.select(key, nat).unionByName(made.select(key, nat))
