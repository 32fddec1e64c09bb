"""Loading, copying, key and check jobs: exact round trips and brute-force restatements."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlake.plans import entrypoints as jobs


def test_bulk_copy_reports_rows(spark, tiny):
    clean = jobs.clean_transactions(spark, tiny)
    last_month = spark.read.parquet(f"{tiny}/fund_txns.parquet").agg(
        F.trunc(F.max("batch_date"), "month")).first()[0]
    steps = {r["step"]: r for r in jobs.bulk_copy(spark, tiny).collect()}
    recent = clean.where(F.col("batch_date") >= F.lit(last_month)).count()
    assert steps["initial"]["rows_copied"] == clean.count() - recent
    assert steps["rerun_last_month"]["rows_copied"] == recent
    assert steps["rerun_last_month"]["rows_in_table"] == clean.count()


def test_database_scan_round_trip(spark, tiny):
    back = jobs.jdbc_scan(spark, tiny)
    nav = jobs.fact_nav(spark, tiny).select("scheme_code", "date_key", F.col("nav").cast("double").alias("nav"),
                                            "source")
    assert back.rdd.getNumPartitions() == 8
    assert back.exceptAll(nav).count() == 0 and nav.exceptAll(back).count() == 0


def test_surrogate_keys_stable_and_unique(spark, tiny):
    keys = jobs.surrogate_keys(spark, tiny)
    for dim in ("dim_fund", "dim_investor"):
        d = keys.where(F.col("dimension") == dim)
        assert d.select("surrogate_key").distinct().count() == d.count()
        assert d.where(F.col("surrogate_key") <= 0).count() == 0
        first_max = d.where("assigned_in_load = 1").agg(F.max("surrogate_key")).first()[0]
        second_min = d.where("assigned_in_load = 2").agg(F.min("surrogate_key")).first()[0]
        assert second_min is None or second_min > first_max
    funds = jobs.dim_fund(spark, tiny).count()
    assert keys.where("dimension = 'dim_fund'").count() == funds


def test_investor_dimension(spark, tiny):
    dim = jobs.dim_investor(spark, tiny)
    ids = jobs.clean_transactions(spark, tiny).select("investor_id").distinct()
    assert dim.select("investor_id").exceptAll(ids).count() == 0 and ids.exceptAll(dim.select("investor_id")).count() == 0
    assert dim.select("investor_key").distinct().count() == dim.count()
    assert dim.where(~F.col("risk_profile").isin("Conservative", "Moderate", "Aggressive")).count() == 0
    assert dim.where(~F.col("investor_segment").isin("Retail", "HNI", "Institutional")).count() == 0
    assert dim.where(F.col("kyc_status").isNull()).count() == 0


def test_loaded_warehouse_meets_its_constraints(spark, tiny):
    bad = jobs.dq_constraints(spark, tiny).where(~F.col("passed")).collect()
    assert bad == []


def test_metric_bounds_statuses(spark, tiny):
    b = jobs.dq_metric_bounds(spark, tiny)
    assert {r[0] for r in b.select("status").distinct().collect()} <= {"passed", "warning", "skipped"}
    dd = b.where("metric = 'max_drawdown'")
    metrics = jobs.fund_metrics(spark, tiny).count() + jobs.feed_fund_metrics(spark, tiny).count()
    assert dd.count() == metrics
    assert dd.where("status = 'warning'").count() == 0


def test_top_funds_by_category_brute_force(spark, tiny):
    top = jobs.top_funds_by_category(spark, tiny).collect()
    assert top, "the chosen sub-category has ranked funds"
    sub = top[0]["sub_category"]
    m = jobs.feed_fund_metrics(spark, tiny).join(jobs.dim_fund(spark, tiny), "scheme_code").where(
        (F.col("sub_category") == sub) & F.col("cagr_3y").isNotNull())
    ranked = sorted(((-r["cagr_3y"], r["scheme_code"]) for r in m.collect()))[:10]
    assert [(r["rank_pos"], r["scheme_code"], r["metric_value"]) for r in top] == [
        (i + 1, code, -v) for i, (v, code) in enumerate(ranked)]


def test_category_rank_is_dense(spark, tiny):
    r = jobs.category_rank(spark, tiny)
    w = Window.partitionBy("sub_category").orderBy(F.desc("cagr_3y"))
    check = r.withColumn("x", F.dense_rank().over(w)).where(F.col("x") != F.col("rank_in_category"))
    assert check.count() == 0
