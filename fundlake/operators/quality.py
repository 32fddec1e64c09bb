"""Data-quality checks and profiles.  Each check returns a small DataFrame.

The checks are single aggregates over the checked table, so they run as
one distributed pass with partial aggregation; nothing but their one-row
or one-row-per-column results ever leaves the executors.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fundlake.operators.cleaning import with_z_score
from fundlake.operators.facts import by_copies, shared_marks

log = logging.getLogger("fundlake.quality")

# Type families used when comparing schemas.
TYPE_FAMILIES = {
    "string": "string", "varchar": "string", "char": "string",
    "byte": "integer", "tinyint": "integer", "short": "integer", "smallint": "integer",
    "integer": "integer", "int": "integer", "long": "integer", "bigint": "integer",
    "float": "floating", "double": "floating", "decimal": "floating",
    "timestamp": "temporal", "timestamp_ntz": "temporal", "date": "temporal",
    "boolean": "boolean",
}
# Processed transaction schema, as (column, type).
TRANSACTION_SCHEMA = (("investor_id", "string"), ("scheme_code", "string"),
                      ("transaction_date", "timestamp"), ("amount", "double"),
                      ("transaction_type", "string"), ("units", "double"),
                      ("nav_at_transaction", "double"))
# Required columns of ingested quotes.
QUOTE_REQUIRED = ("ticker", "date", "open", "high", "low", "close", "volume")


def _is_missing(df: DataFrame, c: str) -> Column:
    if df.schema[c].dataType.typeName() in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def type_family(t: DataType | str) -> str:
    name = t if isinstance(t, str) else t.simpleString()
    base = name.split("(")[0].lower()
    return TYPE_FAMILIES.get(base, base)


def completeness(df: DataFrame, required_cols=QUOTE_REQUIRED) -> DataFrame:
    """Null count and percentage for each required column with nulls or absent."""
    present = [c for c in required_cols if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(present)]
    one = df.agg(*aggs)
    stacked = []
    for i, c in enumerate(required_cols):
        if c in present:
            n = F.col(f"n{present.index(c)}")
            stacked.append(F.struct(F.lit(c).alias("column_name"), n.alias("null_count"),
                                    F.lit(False).alias("missing_column")))
        else:
            stacked.append(F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("null_count"),
                                    F.lit(True).alias("missing_column")))
    rows = one.select("__rows", F.explode(F.array(*stacked)).alias("r"))
    out = rows.select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.null_count").cast("long").alias("null_count"),
        F.when(F.col("r.missing_column"), F.lit(100.0))
        .otherwise(F.round(F.try_divide(F.col("r.null_count") * 100.0, F.col("__rows")), 2))
        .alias("null_pct"),
        F.col("r.missing_column").alias("missing_column"),
    )
    return out.where((F.col("null_count") > 0) | F.col("missing_column"))


def schema_violations(spark: SparkSession, df: DataFrame, expected=TRANSACTION_SCHEMA,
                      presence_only: bool = False) -> DataFrame:
    """Expected columns that are absent or of another type family (metadata only)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, typ in expected:
        if name not in actual:
            rows.append((name, "missing", typ, None))
        elif not presence_only and type_family(actual[name]) != type_family(typ):
            rows.append((name, "type_mismatch", typ, actual[name].simpleString()))
    return spark.createDataFrame(
        rows, "column_name string, issue string, expected_type string, actual_type string")


def freshness(df: DataFrame | None, date_col: str, max_age_days: int, now: dt.date,
              label: str) -> DataFrame:
    """Whether the newest value is at most ``max_age_days`` whole days before ``now``.

    Future values are fresh; an empty input or absent column is not fresh.
    """
    spark = df.sparkSession if df is not None else SparkSession.getActiveSession()
    if df is None or date_col not in df.columns:
        return spark.createDataFrame(
            [(label, None, None, max_age_days, False)],
            "label string, newest date, age_days int, max_age_days int, fresh boolean")
    newest = df.agg(F.max(F.col(date_col)).alias("m"))
    now_ts = F.to_timestamp(F.lit(now.isoformat()))
    newest_ts = F.col("m").cast("timestamp")
    age = F.floor((F.unix_micros(now_ts) - F.unix_micros(newest_ts)) / F.lit(86_400_000_000)).cast("int")
    return newest.select(
        F.lit(label).alias("label"), F.to_date(F.col("m")).alias("newest"), age.alias("age_days"),
        F.lit(max_age_days).cast("int").alias("max_age_days"),
        F.coalesce(age <= F.lit(max_age_days), F.lit(False)).alias("fresh"))


def duplicate_count_expr(df: DataFrame, key_cols) -> Column:
    keys = [c for c in key_cols if c in df.columns]
    if not keys:
        return F.lit(0).cast("long")
    return (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).cast("long")


def duplicates(df: DataFrame, key_cols, label: str) -> DataFrame:
    """Rows beyond the first per key; null key values match each other."""
    return df.agg(F.lit(label).alias("label"), F.count(F.lit(1)).cast("long").alias("rows"),
                  duplicate_count_expr(df, key_cols).alias("duplicate_count"))


def anomalies(df: DataFrame, value_col: str = "close", group_col: str = "ticker",
              z_threshold: float = 5.0, date_col: str = "date") -> DataFrame:
    """Rows whose per-series z-score exceeds the threshold, with the score."""
    if value_col not in df.columns or group_col not in df.columns:
        return df.sparkSession.createDataFrame(
            [], f"{group_col} string, {date_col} date, {value_col} double, z_score double")
    scored = with_z_score(df.select(group_col, date_col, value_col), value_col, group_col)
    return scored.where(F.abs("z_score") > z_threshold)


def quality_report(df: DataFrame, label: str, required_cols, key_cols, date_col: str,
                   max_age_days: int, now: dt.date) -> DataFrame:
    """One fused aggregate: rows, null cells, duplicates, freshness, pass flag."""
    present = [c for c in required_cols if c in df.columns]
    absent = [c for c in required_cols if c not in df.columns]
    null_cells = sum((F.count_if(_is_missing(df, c)) for c in present), F.lit(0))
    null_cells = null_cells + F.count(F.lit(1)) * F.lit(len(absent))
    newest = F.max(F.col(date_col)) if date_col in df.columns else F.lit(None).cast("date")
    one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 null_cells.cast("long").alias("null_cells"),
                 duplicate_count_expr(df, key_cols).alias("duplicate_count"),
                 newest.alias("newest"))
    now_ts = F.to_timestamp(F.lit(now.isoformat()))
    age = F.floor((F.unix_micros(now_ts) - F.unix_micros(F.col("newest").cast("timestamp")))
                  / F.lit(86_400_000_000))
    fresh = F.coalesce(age <= F.lit(max_age_days), F.lit(False))
    return one.select(
        F.lit(label).alias("label"), "row_count", "null_cells", "duplicate_count",
        fresh.alias("fresh"),
        ((F.col("null_cells") == 0) & (F.col("duplicate_count") == 0) & fresh).alias("passed"))


def cleaned_summary(df: DataFrame, label: str) -> DataFrame:
    """Rows, tickers and outliers of a cleaned NAV table (the gate's report)."""
    return df.agg(F.lit(label).alias("label"), F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("ticker").alias("tickers"),
                  F.count_if("is_outlier").alias("outliers"))


def feed_profile(rows: DataFrame, label: str = "feed") -> DataFrame:
    """Profile of parsed feed rows."""
    return rows.agg(
        F.lit(label).alias("label"), F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("scheme_code").cast("long").alias("distinct_codes"),
        F.count_distinct(F.when(F.col("amc") != "", F.col("amc"))).cast("long").alias("distinct_houses"),
        F.count_distinct(F.when(F.col("scheme_type") != "", F.col("scheme_type"))).cast("long")
        .alias("distinct_types"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav"),
        F.count_if(F.col("nav").isNull()).cast("long").alias("null_nav"))


def quote_profile(quotes: DataFrame, tz: str, label: str = "quotes") -> DataFrame:
    """Profile of ingested quotes (trade dates in the local zone)."""
    from fundlake.functions.dates import local_date

    d = local_date(F.col("date"), tz)
    return quotes.agg(
        F.lit(label).alias("label"), F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("ticker").cast("long").alias("distinct_codes"),
        F.lit(None).cast("long").alias("distinct_houses"),
        F.lit(None).cast("long").alias("distinct_types"),
        F.min(d).alias("min_date"), F.max(d).alias("max_date"),
        F.min("close").alias("min_nav"), F.max("close").alias("max_nav"),
        F.count_if(F.col("close").isNull()).cast("long").alias("null_nav"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, as one union of one-row aggregates."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(fact_nav: DataFrame, dim_fund: DataFrame, fact_txn: DataFrame,
            dim_investor: DataFrame) -> DataFrame:
    """NAV facts without a fund and transaction facts without an investor."""
    nav = (fact_nav.select("scheme_code").join(dim_fund.select("scheme_code"), "scheme_code", "left_anti")
           .agg(F.lit("nav_without_fund").alias("check"), F.count(F.lit(1)).cast("long").alias("orphans")))
    txn = (fact_txn.select("investor_id").join(dim_investor.select("investor_id"), "investor_id", "left_anti")
           .agg(F.lit("transactions_without_investor").alias("check"),
                F.count(F.lit(1)).cast("long").alias("orphans")))
    return nav.unionByName(txn)


def rule_counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: number of rows violating it (``rules`` give the violation)."""
    one = df.agg(*[F.count_if(cond).cast("long").alias(f"r{i}") for i, cond in enumerate(rules.values())])
    stacked = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
                        for i, name in enumerate(rules)])
    return one.select(F.explode(stacked).alias("x")).select(
        F.lit(table).alias("table_name"), F.col("x.rule").alias("rule"),
        F.col("x.violations").alias("violations"))


def key_violations(df: DataFrame, table: str, keys: list[str], large: bool = False) -> DataFrame:
    """Rows beyond the first per declared unique key, plus null key rows.

    The keys of a ``large`` table are compared by short marks first, and in full only where these repeat, so that its
    keys are neither shuffled nor held in memory.
    """
    nulls = F.count_if(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull())
    if large:
        marked = df.select(*keys, F.xxhash64(*keys).alias("__mark"))
        copies = by_copies(marked, shared_marks(marked), True).groupBy(*keys).count()
        surplus = copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("dup"))
        one = surplus.crossJoin(df.agg(nulls.cast("long").alias("nul")))
    else:
        one = df.agg(duplicate_count_expr(df, keys).alias("dup"), nulls.cast("long").alias("nul"))
    name = ",".join(keys)
    return one.select(F.explode(F.array(
        F.struct(F.lit(f"unique({name})").alias("rule"), F.col("dup").alias("violations")),
        F.struct(F.lit(f"not_null({name})").alias("rule"), F.col("nul").alias("violations")),
    )).alias("x")).select(F.lit(table).alias("table_name"), "x.rule", "x.violations")


def fk_violations(child: DataFrame, parent: DataFrame, table: str, col: str,
                  parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-null ``col`` has no parent row."""
    pc = parent_col or col
    parents = parent.select(F.col(pc).alias(col)).distinct()
    bad = child.where(F.col(col).isNotNull()).select(col).join(parents, col, "left_anti")
    return bad.agg(F.lit(table).alias("table_name"), F.lit(f"fk({col})").alias("rule"),
                   F.count(F.lit(1)).cast("long").alias("violations"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
