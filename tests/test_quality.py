"""Quality checks on a small table of bond prices with planted faults."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.operators import quality

TODAY = dt.date(2024, 3, 20)
#: Made-up prices: one missing, one repeated row, and one far off the rest.
PRICES = [("B-7", dt.date(2024, 3, 1 + i), 50.0 + i % 3) for i in range(17)] + [
    ("B-7", dt.date(2024, 3, 18), 900.0), ("C-2", dt.date(2024, 3, 4), None), ("C-2", dt.date(2024, 3, 5), 7.5), ("C-2", dt.date(2024, 3, 5), 7.5)]


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(PRICES, "ticker string, date date, nav double").cache()


def test_missing_values_are_counted_by_column(prices):
    found = {r.column_name: (r.null_count, r.null_pct, r.missing_column) for r in quality.completeness(prices, ["ticker", "nav", "volume"]).collect()}
    assert found == {"nav": (1, 4.76, False), "volume": (21, 100.0, True)}


def test_types_count_by_family(spark, prices):
    wanted = (("ticker", "string"), ("nav", "string"), ("units", "double"))
    assert {(r.column_name, r.issue) for r in quality.schema_violations(spark, prices, wanted).collect()} == {("nav", "type_mismatch"), ("units", "missing")}


@pytest.mark.parametrize(("limit", "fresh"), [(1, False), (2, True)])
def test_age_limit_includes_its_last_day(prices, limit, fresh):
    row = quality.freshness(prices, "date", limit, TODAY, "bonds").first()
    assert (row.newest, row.age_days, row.fresh) == (dt.date(2024, 3, 18), 2, fresh)


def test_repeats_and_outliers(prices):
    assert quality.duplicates(prices, ("ticker", "date"), "bonds").first().duplicate_count == 1
    far_off = quality.anomalies(prices, "nav", "ticker", z_threshold=3.0).collect()
    assert [(r.ticker, r.nav) for r in far_off] == [("B-7", 900.0)]


def test_report_passes_only_without_any_fault(prices):
    judge = lambda rows: quality.quality_report(rows, "bonds", ("ticker", "date", "nav"), ("ticker", "date"), "date", 5, TODAY).first()
    assert (judge(prices).null_cells, judge(prices).duplicate_count, judge(prices).passed) == (1, 1, False)
    assert judge(prices.where("ticker = 'B-7'")).passed and not judge(prices.limit(0)).passed
