"""Loads into the stored star schema: keys, precedence and results outlast later loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.operators import merge
from fundlake.operators.facts import newest_by_precedence
from fundlake.plans.loads import StarStore
from fundlake.plans.warehouse import Warehouse
from fundlake.session import run_dir
from fundlake.sources.snapshots import latest_snapshot, write_snapshot


def test_a_new_house_changes_no_stored_key(spark, tiny):
    store = StarStore(spark, run_dir(spark, "keys"))
    keys = {"dim_amc": ("amc_name", "amc_key"), "dim_fund": ("scheme_code", "fund_key")}
    first = {t: dict(store.load_dimension(t, Warehouse(spark, tiny)).select(*c).collect()) for t, c in keys.items()}
    later = Warehouse(spark, tiny)
    # A made-up house and scheme that sort before all others.
    later.history = later.history.unionByName(later.history.limit(1).withColumn("amc", F.lit("!A")).withColumn("scheme_code", F.lit("!1")))
    for table, columns in keys.items():
        second = dict(store.load_dimension(table, later).select(*columns).collect())
        assert len(second) == len(first[table]) + 1 and len(set(second.values())) == len(second)
        assert first[table].items() <= second.items()


def test_feed_prices_never_replace_history(spark):
    columns = "scheme_code string, date_key int, nav int, source_rank int"
    stored = spark.createDataFrame([("a", 1, 10, 2), ("b", 1, 20, 1), ("c", 1, 30, 1), ("d", 1, 40, 2)], columns)
    new = spark.createDataFrame([("a", 1, 11, 1), ("b", 1, 19, 1), ("c", 1, 29, 2), ("e", 1, 50, 1)], columns)
    made = {r.scheme_code: r.nav for r in newest_by_precedence(stored, new).collect()}
    assert made == {"a": 10, "b": 19, "c": 29, "d": 40, "e": 50}


def test_a_rerun_replaces_the_snapshot_of_its_day(spark):
    path, day = run_dir(spark, "snapshots"), dt.date(2024, 5, 1)
    assert write_snapshot(spark.range(3), path, day).count() == 3
    second = write_snapshot(spark.range(5), path, day)
    write_snapshot(spark.range(7), path, dt.date(2024, 4, 30))
    assert (second.count(), latest_snapshot(spark, path).count()) == (5, 5)
    assert write_snapshot(spark.range(0), run_dir(spark, "snapshots"), day).count() == 0


def test_metric_groups_write_their_own_columns(spark, tiny):
    store = StarStore(spark, run_dir(spark, "returns"))
    metrics = Warehouse(spark, tiny).fund_metrics
    store.load_metrics(metrics, ("beta",))
    store.load_metrics(metrics.withColumn("beta", F.lit(9.0)), ("max_drawdown",))
    stored = store.read("fact_returns").select("scheme_code", "beta", "max_drawdown", "alpha")
    want = metrics.select("scheme_code", "beta", "max_drawdown", F.lit(None).cast("double").alias("alpha"))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_a_merge_that_fails_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    path, part = run_dir(spark, "merge"), F.floor(F.col("id") / 4)

    def load(rows):
        return merge.merge_parts(rows, path, part, lambda stored, new: merge.upsert(stored, new, ["id"]))

    def broken(rows, *rest, **more):
        """Fails in a task after others have written their files."""
        bad = F.when(F.col("id") == 9, F.raise_error(F.lit("lost"))).otherwise(F.col("v"))
        return whole(rows.withColumn("v", bad.cast("int")), *rest, **more)

    first, later = spark.range(12).withColumn("v", F.lit(1)), spark.range(8, 14).withColumn("v", F.lit(2))
    whole = merge.write_parts
    for rows, before in ((first, None), (later, 12)):
        monkeypatch.setattr(merge, "write_parts", broken)
        with pytest.raises(Exception, match="lost"):
            load(rows)
        stored = merge.stored_table(spark, path)
        assert (stored and stored.where("v = 1").count()) == before
        # What a job that ended before its commit leaves behind.
        spark.range(3).write.parquet(f"{path}/.spark-staging-lost/part=1")
        spark.range(3).write.parquet(f"{path}/_temporary/0/part=1") if before else None
        monkeypatch.setattr(merge, "write_parts", whole)
        load(rows)
        load(rows)
        spark._jvm.org.apache.hadoop.fs.FileSystem.get(spark._jsc.hadoopConfiguration()).delete(
            spark._jvm.org.apache.hadoop.fs.Path(f"{path}/.spark-staging-lost"), True)
    assert sorted(merge.stored_table(spark, path).select("id", "v").collect()) == [(i, 1 if i < 8 else 2) for i in range(14)]


def test_a_full_load_that_failed_is_completed_by_the_next(spark, tiny, monkeypatch):
    store, whole = StarStore(spark, run_dir(spark, "load")), merge.write_parts

    def stopped(rows, path, *rest, **more):
        whole(rows, path, *rest, **more)
        if path.endswith("fact_transactions"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "write_parts", stopped)
    with pytest.raises(RuntimeError):
        store.load(Warehouse(spark, tiny))
    monkeypatch.setattr(merge, "write_parts", whole)
    made = {r.table_name: r.row_count for r in store.load(Warehouse(spark, tiny)).collect()}
    w = Warehouse(spark, tiny)
    want = {"fact_nav": w.fact_nav, "fact_transactions": w.fact_transactions, "fact_sip": w.fact_sip, "fact_returns": w.fund_metrics}
    for table, rows in want.items():
        stored = store.read(table).select(*rows.columns)
        assert made[table] == rows.count() and stored.exceptAll(rows).count() == 0, table


def test_oversized_and_infinite_values_are_rejected_with_a_reason(spark, tiny):
    w = Warehouse(spark, tiny)
    good = w.raw("fund_txns").where("amount rlike '^[0-9.]+$' and transaction_type = 'SIP' and transaction_date rlike '^2[0-9-]{9}$'").limit(1)
    # Amounts made up for the test.
    landed = good.withColumn("amount", F.explode(F.array(F.lit("1" * 21), F.lit("9" * 50), F.lit("5"))))
    from fundlake.operators import facts
    found = facts.transaction_candidates(landed, w.dim_fund, w.calendar)
    assert sorted(r.reason or "" for r in found.collect()) == ["", "amount_out_of_range", "amount_out_of_range"]
    assert facts.fact_transactions(found).count() == 1
    code = w.dim_fund.first().scheme_code
    navs = spark.createDataFrame([(code, dt.date(2024, 1, 1), x) for x in (float("inf"), 1e20, float("nan"), 7.0)], "scheme_code string, date date, nav double")
    assert [r.reason for r in facts.judged_navs(navs, w.dim_fund, w.calendar).orderBy("nav").collect()] == [
        None, "nav_out_of_range", "nav_out_of_range", "non_positive_nav"]


def test_keys_are_those_of_the_stored_dimensions(spark, tiny):
    from fundlake.plans.entrypoints import resolve_keys

    root = run_dir(spark, "resolve")
    store = StarStore(spark, root)
    rows = store.load_dimension("dim_fund", Warehouse(spark, tiny))
    # A scheme made up for the test was stored first, so no key is what a new numbering would give.
    merge.write_parts(rows.withColumn("fund_key", F.col("fund_key") + 500).withColumn("part", F.lit(0)), f"{root}/dim_fund")
    keys = dict(store.read("dim_fund").select("scheme_code", "fund_key").collect())
    found = resolve_keys(spark, tiny, root).where("fund_key is not null").select("scheme_code", "fund_key").distinct().collect()
    assert found and all(keys[r.scheme_code] == r.fund_key > 500 for r in found)


def test_hashes_are_computed_on_reading_and_copies_load_once(spark):
    from fundlake.operators import facts

    # Transactions made up for the test; the first three share a hash, as ids are joined by a bar.
    rows = [("a|b", "c", 2), ("a", "b|c", 1), ("a", "b|c", 3), ("a", "c", 1)]
    raw = spark.createDataFrame([(i, f, "2024-01-05", "10", "SIP", 1.0, 10.0, dt.date(2024, 1, day)) for i, f, day in rows],
                                "investor_id string, scheme_code string, transaction_date string, amount string, transaction_type string, "
                                "units double, nav_at_transaction double, batch_date date")
    funds = spark.createDataFrame([("c",), ("b|c",)], "scheme_code string")
    found = facts.transaction_candidates(raw, funds, (dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    loaded = facts.fact_transactions(found)
    assert "transaction_hash" not in loaded.columns
    assert sorted((r.investor_id, r.scheme_code) for r in loaded.collect()) == [("a", "b|c"), ("a", "c")]
    assert facts.with_hash(loaded).select("transaction_hash").distinct().count() == 2
    assert sorted(r.batch_date.day for r in facts.rejected_transactions(found).collect()) == [2, 3]


def test_a_snapshot_of_one_date_is_written_where_its_rows_are(spark):
    from fundlake.sources.snapshots import write_snapshot

    path = run_dir(spark, "snapshot")
    for _ in range(2):
        back = write_snapshot(spark.range(0, 30, 1, 3), path, dt.date(2024, 1, 1))
    assert back.count() == 30 and back.select("_metadata.file_name").distinct().count() == 3
