"""Metrics kept up to date from delivery to delivery.

One row a fund holds what its whole history comes to: row count, peak, deepest fall and the sums of its regression on the
benchmark. A new day moves this state on, and only the rows of the trailing year and those near the starts of the trailing returns
are read again. Funds with a corrected or late price are computed anew, and so are those that already have days which a
benchmark price of the delivery changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS, Params
from fundlake.operators import facts, metrics
from fundlake.operators.joins import benchmark_returns, daily_returns
from fundlake.plans.loads import StarStore
from fundlake.plans.warehouse import Warehouse
from fundlake.session import written

STATE_TABLE = "metric_state"


def _navs(rows: DataFrame) -> DataFrame:
    return rows.select("scheme_code", "date", F.col("nav").cast("double").alias("nav"))


def _bench_returns(store: StarStore, p: Params) -> DataFrame:
    """The benchmark's daily returns: a row a day."""
    return benchmark_returns(daily_returns(_navs(store.dated_navs().where(F.col("scheme_code") == p.benchmark))), p.benchmark)


def _computed(navs: DataFrame, bench: DataFrame, p: Params) -> DataFrame:
    """State and metrics of funds from their whole history."""
    state = written(metrics.whole_state(metrics.enrich_series(navs, bench)), "state")
    return state.join(metrics.metrics_from_state(state, navs, p).drop("as_of"), "scheme_code")


def _with_alpha(funds: DataFrame, p: Params) -> DataFrame:
    """``funds`` with alpha and the Treynor ratio, which also follow from the benchmark's newest metrics."""
    bench = funds.where(F.col("scheme_code") == p.benchmark)
    done = metrics.add_alpha_treynor(funds.drop("alpha", "treynor_ratio"), bench, p)
    return funds.select("scheme_code", *metrics.STATE).join(done.drop("as_of"), "scheme_code")


def months_read(first: dt.date, last: dt.date, p: Params) -> list[int]:
    """The months that hold the trailing windows and look-back starts of all funds whose last dates lie in a range."""
    def between(low: dt.date, high: dt.date) -> set[int]:
        return {n // 12 * 100 + n % 12 + 1 for n in range(low.year * 12 + low.month - 1, high.year * 12 + high.month)}

    near, found = dt.timedelta(p.lookback_tolerance_days + 1), between(first - dt.timedelta(p.trailing_window_days), last)
    for years, _ in p.history_gates:
        found |= between(first.replace(year=first.year - years, day=1) - near, last.replace(year=last.year - years, day=28) + near)
    return sorted(found)


def start_metrics(store: StarStore, w: Warehouse) -> None:
    """Load the NAVs of ``w`` into an empty store, and compute the state and metrics of every fund."""
    store.load_nav(w)
    funds = _with_alpha(written(_computed(_navs(store.dated_navs()), _bench_returns(store, w.params), w.params), "metrics"), w.params)
    store.replace_rows(STATE_TABLE, funds, "scheme_code")
    store.load_metrics(store.read(STATE_TABLE).select("scheme_code", "as_of", *METRIC_COLUMNS))


def update_metrics(store: StarStore, delivery: Warehouse) -> DataFrame:
    """Apply a delivery of prices and return every metric that it changed, with its old and new value and date.

    The returns fact gets the new metrics, and the state is stored for the next delivery. The same delivery changes nothing
    when it is applied again.
    """
    p = delivery.params
    columns = [c for c in facts.FACT_NAV_COLUMNS if c != "is_outlier"] + ["source_rank", "price"]
    rows = written(delivery.fact_nav_rows.select(*columns, "date"), "delivered")
    months = [r[0] for r in rows.select(F.floor(F.col("date_key") / 100)).distinct().collect()]  # a value a month
    old = written(store.read(STATE_TABLE), "old-metrics")
    stored = store.dated_navs(months)
    merged = facts.newest_by_precedence(stored.select(*rows.columns), rows)
    before = stored.select("scheme_code", "date", F.col("nav").alias("was"))
    changed = written(_navs(merged.join(before, ["scheme_code", "date"], "left").where(~F.col("nav").eqNullSafe(F.col("was")))), "changed-navs")
    store.load_nav(delivery)

    bench, bench_from = _bench_returns(store, p), changed.where(F.col("scheme_code") == p.benchmark).agg(F.min("date")).first()[0]
    first = changed.groupBy("scheme_code").agg(F.min("date").alias("from"))
    late = F.col("as_of").isNull() | (F.col("from") <= F.col("as_of"))
    if bench_from is not None:
        late = late | (F.col("as_of") >= F.lit(bench_from))
    kinds = written(first.join(old.select("scheme_code", "as_of"), "scheme_code", "full").select(
        "scheme_code", "from", "as_of", F.coalesce(late, F.lit(False)).alias("anew")), "touched")
    anew = kinds.where("anew").select("scheme_code")
    parts = [old.join(kinds.where("anew or from is not null").select("scheme_code"), "scheme_code", "left_anti")]
    if anew.take(1):
        parts.append(_computed(_navs(store.dated_navs().join(anew, "scheme_code", "left_semi")), bench, p))
    later = changed.join(kinds.where("not anew").select("scheme_code"), "scheme_code", "left_semi")
    state = written(metrics.advanced_state(old, later, bench), "state")
    ends = state.agg(F.min("as_of"), F.max("as_of")).first()
    if ends[0] is not None:
        recent = _navs(store.dated_navs(months_read(*ends, p)).join(state.select("scheme_code"), "scheme_code", "left_semi"))
        parts.append(state.join(metrics.metrics_from_state(state, recent, p).drop("as_of"), "scheme_code"))
    funds = parts[0]
    for part in parts[1:]:
        funds = funds.unionByName(part, allowMissingColumns=True)
    new = written(_with_alpha(written(funds, "metrics"), p), "new-metrics")
    changes = written(changed_metrics(old, new), "changes")
    store.load_metrics(new.join(changes, "scheme_code", "left_semi").select("scheme_code", "as_of", *METRIC_COLUMNS))
    store.replace_rows(STATE_TABLE, new, "scheme_code")
    return changes


def changed_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for every fund and metric whose value differs; null counts as a value."""
    def long(df: DataFrame, age: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias(f"{age}_value")) for c in METRIC_COLUMNS])
        return df.select("scheme_code", F.col("as_of").alias(f"{age}_as_of"), F.inline(pairs))

    both = long(new, "new").join(long(old, "old"), ["scheme_code", "metric"], "left")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "scheme_code", "metric", "old_as_of", "new_as_of", "old_value", "new_value")
