"""Repeatable merges into stored Parquet tables.

A stored table is a folder that Spark's own writer partitions by one column. A merge reads the partitions that the new
rows touch and overwrites these alone, which Spark does when the whole write has succeeded. A load that fails before
that changes nothing, and running it again gives the same table. Insert-only tables grow by plain appends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.session import written

PART = "part"


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table below ``path`` with its partition column, or None where nothing has been stored yet."""
    parts = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*")
    found = parts.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(parts)
    return spark.read.parquet(path) if found else None


def write_parts(rows: DataFrame, path: str, part: str = PART, mode: str = "overwrite") -> None:
    """Write ``rows`` into their partitions: in place of what these hold, or with mode ``append`` beside it.

    Rows are dealt by partition first, and large partitions are split, so that files are neither tiny nor huge.
    """
    (rows.hint("rebalance", part).write.mode(mode).option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


def merge_parts(rows: DataFrame, path: str, part: Column, combine: Callable[[DataFrame, DataFrame], DataFrame],
                append: bool = False) -> DataFrame:
    """Merge ``rows`` into the table below ``path`` and return the table.

    ``combine(stored, rows)`` gives the new content of the partitions that ``rows`` touch, or with ``append`` the rows to
    add to them. Only these partitions are read. Each value of ``part``, a whole number, is one partition.
    """
    spark = rows.sparkSession
    stored, rows = stored_table(spark, path), rows.withColumn(PART, part.cast("int"))
    if stored is None:
        write_parts(rows, path)
    else:
        rows = written(rows, "incoming")
        touched = [r[0] for r in rows.select(PART).distinct().collect()]  # a value for each month or the like
        write_parts(combine(stored.where(F.col(PART).isin(touched)), rows), path, mode="append" if append else "overwrite")
    return spark.read.schema(rows.schema).parquet(path) if stored is None else spark.read.parquet(path)


def upsert(target: DataFrame | None, incoming: DataFrame, keys: list[str],
           update_cols: list[str] | None = None) -> DataFrame:
    """Insert new keys; for existing keys overwrite ``update_cols``.

    Columns not in ``update_cols`` keep their stored value (e.g. a fund's
    source or inception date).  An incoming NULL does overwrite: presence of
    the incoming row is tracked by a marker, not by coalescing values.
    Stored rows without an incoming row are kept; nothing is deleted.
    """
    if target is None:
        return incoming
    cols = [c for c in target.columns]
    for c in incoming.columns:
        if c not in cols:
            cols.append(c)
    update = set(incoming.columns) - set(keys) if update_cols is None else set(update_cols)
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = incoming.withColumn("__s", F.lit(True)).alias("s")
    j = t.join(s, keys, "full_outer")
    s_present = F.col("s.__s").isNotNull()
    t_present = F.col("t.__t").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
            continue
        in_t, in_s = c in target.columns, c in incoming.columns
        tc = F.col(f"t.{c}") if in_t else F.lit(None)
        sc = F.col(f"s.{c}") if in_s else F.lit(None)
        if in_s and c in update:
            expr = F.when(s_present, sc).otherwise(tc)
        else:
            expr = F.when(t_present, tc).otherwise(sc)
        out.append(expr.alias(c))
    return j.select(*out)


def column_upsert(target: DataFrame | None, incoming: DataFrame, keys: list[str],
                  columns: list[str]) -> DataFrame:
    """Merge one job's ``columns`` into shared rows; other columns untouched."""
    return upsert(target, incoming.select(*keys, *columns), keys, update_cols=columns)


def insert_if_absent(target: DataFrame | None, incoming: DataFrame, key: str,
                     order: Column | None = None) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not stored yet, one per key.

    Within the batch the first row per key wins by ``order`` (smallest);
    the choice is an aggregate of a struct minimum, so a key repeated in a
    third of the batch is still reduced map-side before the shuffle.
    """
    payload_cols = [c for c in incoming.columns if c != key]
    if order is None:
        first = incoming.groupBy(key).agg(F.min(F.struct(*payload_cols)).alias("p"))
        first = first.select(key, *[F.col(f"p.{c}").alias(c) for c in payload_cols])
    else:
        first = (incoming.withColumn("__o", order).groupBy(key)
                 .agg(F.min(F.struct("__o", *payload_cols)).alias("p"))
                 .select(key, *[F.col(f"p.{c}").alias(c) for c in payload_cols]))
    if target is None:
        return first
    return first.join(target.select(key), key, "left_anti")


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add absent nullable columns of ``schema`` as typed nulls (idempotent)."""
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def add_table_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that a catalog table lacks; its stored rows are null there (idempotent)."""
    present = spark.table(table).columns
    missing = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in present]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
