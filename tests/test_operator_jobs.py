"""Operator-level jobs agree with the jobs they are stages or variants of."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS
from fundlake.plans import entrypoints as jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_rerun_replaces(spark, tiny):
    assert _same(jobs.snapshot_write(spark, tiny), jobs.clean_transactions(spark, tiny))


def test_latest_snapshot_is_newest_feed(spark, tiny):
    cols = ["file_name", "line_no", "scheme_code", "scheme_name", "nav", "date", "amc", "scheme_type"]
    assert _same(jobs.latest_snapshot(spark, tiny).select(*cols), jobs.latest_feed_snapshot(spark, tiny))


def test_file_scan_equals_clean_transactions(spark, tiny):
    assert _same(jobs.file_scan(spark, tiny), jobs.clean_transactions(spark, tiny))


def test_type_map_covers_every_row(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/fund_txns.parquet").count()
    assert jobs.canonical_txn_type(spark, tiny).agg(F.sum("rows")).first()[0] == raw


def test_clean_nav_is_the_union(spark, tiny):
    n = jobs.clean_quotes(spark, tiny).count() + jobs.clean_feed_nav(spark, tiny).count()
    assert jobs.clean_nav(spark, tiny).count() == n


def test_add_column_keeps_the_table(spark, tiny):
    stored = jobs.add_column(spark, tiny)
    full = jobs.fund_metrics(spark, tiny)
    assert stored.columns == full.columns
    assert _same(stored.drop("alpha"), full.drop("alpha"))
    assert stored.where(F.col("alpha").isNotNull()).count() == 0


def test_column_merges_rebuild_the_metrics(spark, tiny):
    assert _same(jobs.returns_column_upsert(spark, tiny).select("scheme_code", "as_of", *METRIC_COLUMNS),
                 jobs.fund_metrics(spark, tiny))


def test_lookback_start_gives_the_one_year_return(spark, tiny):
    starts = jobs.asof_lookback(spark, tiny).where("years = 1 AND start_nav IS NOT NULL")
    ret = jobs.return_metrics(spark, tiny).where("return_1y IS NOT NULL")
    last = jobs.nav_series(spark, tiny).groupBy("scheme_code").agg(F.max_by("nav", "date").alias("last"))
    j = ret.join(starts, ["scheme_code", "as_of"]).join(last, "scheme_code")
    rows = j.select("return_1y", F.round((F.col("last") / F.col("start_nav") - 1) * 100, 4).alias("x")).collect()
    assert rows and all(r["return_1y"] == pytest.approx(r["x"]) for r in rows)


def test_resolved_keys_match_the_loaded_facts(spark, tiny):
    resolved = jobs.resolve_keys(spark, tiny).where("reject_reason IS NULL")
    hashes = jobs.txn_hash(spark, tiny).join(
        resolved.select("investor_id", "scheme_code", "transaction_date", "amount", "batch_date").distinct(),
        ["investor_id", "scheme_code", "transaction_date", "amount", "batch_date"], "left_semi")
    assert hashes.select("transaction_hash").distinct().count() == jobs.fact_transactions(spark, tiny).count()


def test_calendar_flags_trading_days(spark, tiny):
    cal = jobs.dim_date(spark, tiny)
    assert cal.count() == 4383
    nav_days = jobs.fact_nav(spark, tiny).select("date_key").distinct().count()
    assert cal.where("is_trading_day").count() == nav_days


def test_written_layers_can_be_dropped(spark, tiny):
    import os

    from fundlake.plans.warehouse import Warehouse

    w = Warehouse(spark, tiny)
    assert w.fund_metrics.count() > 0
    written = list(w.written)
    assert written and all(os.path.isdir(p) for p in written)
    w.drop_written()
    assert not any(os.path.exists(p) for p in written)


def test_second_load_changes_nothing(spark, tiny):
    from fundlake.plans.loads import StarStore
    from fundlake.plans.warehouse import Warehouse
    from fundlake.session import run_dir, written

    store = StarStore(spark, run_dir(spark, "twice"))
    first = {r["table_name"]: r["row_count"] for r in store.load(Warehouse(spark, tiny)).collect()}
    # The second load replaces the files, so the rows of the first are kept aside.
    keys = written(store.read("dim_fund").select("scheme_code", "fund_key"), "first-keys")
    nav = written(store.read("fact_nav"), "first-navs")
    second = {r["table_name"]: r["row_count"] for r in store.load(Warehouse(spark, tiny)).collect()}
    assert first == second
    assert first["fact_nav"] == jobs.fact_nav(spark, tiny).count()
    assert _same(store.read("dim_fund").select("scheme_code", "fund_key"), keys)
    assert _same(store.read("fact_nav"), nav)
