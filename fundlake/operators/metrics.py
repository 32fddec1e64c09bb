"""Per-fund return and risk metrics as of a date.

One window pass over each fund's series (previous row, running peak,
benchmark return of the day) feeds one aggregate per fund; the benchmark's
own metrics come from the same aggregate on its one series.  All
percentages and ratios are rounded to 4 places; metrics use the rounded
CAGR and beta where later formulas depend on them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS, Params
from fundlake.operators.joins import asof_lookback, benchmark_returns, daily_returns, series_window

ROUND = 4


def enrich_series(series: DataFrame, bench_returns: DataFrame | None) -> DataFrame:
    """Add per-row previous date, return, drawdown and the benchmark return of that day.

    The drawdown compounds from the first return, so the first NAV is
    never a peak: the running peak starts at the second row.
    """
    w = series_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    df = series.select(
        "scheme_code", "date", "nav",
        rn.alias("rn"),
        F.lag("date").over(w).alias("prev_date"),
        (F.col("nav") / F.lag("nav").over(w) - 1).alias("r"),
    )
    peak = F.max(F.when(F.col("rn") >= 2, F.col("nav"))).over(run)
    df = df.withColumn("dd", F.when(F.col("rn") >= 2, F.col("nav") / peak - 1))
    if bench_returns is not None:
        df = df.join(F.broadcast(bench_returns), "date", "left")
    else:
        df = df.withColumn("r_bench", F.lit(None).cast("double"))
    return df


def _r(c: Column) -> Column:
    return F.round(c, ROUND)


def metric_aggregates(p: Params, as_of: Column | None = None) -> list[Column]:
    """Aggregates over rows dated on or before ``as_of`` of one fund."""
    as_of = F.col("as_of") if as_of is None else as_of
    date, nav = F.col("date"), F.col("nav")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.max_by(nav, date).alias("last_nav")]
    for years, _gate in p.history_gates:
        target = F.add_months(as_of, -12 * years)
        aggs.append(asof_lookback(nav, date, target, p.lookback_tolerance_days).alias(f"start_{years}y"))
    in_win = F.col("prev_date") >= F.date_sub(as_of, p.trailing_window_days)
    r = F.when(in_win, F.col("r"))
    x = r - F.lit(p.risk_free_pct / 100.0 / p.trading_days)
    aggs += [
        F.count(r).alias("n_win"),
        F.stddev_samp(r).alias("sd_r"),
        F.avg(x).alias("mean_x"),
        F.stddev_samp(x).alias("sd_x"),
        F.avg(F.when(x < 0, x * x)).alias("down_x2"),
        F.min("dd").alias("min_dd"),
        F.regr_slope("r", "r_bench").alias("slope"),
        F.regr_count("r", "r_bench").alias("n_pairs"),
    ]
    return aggs


def finish_metrics(agg: DataFrame, p: Params) -> DataFrame:
    """Turn the aggregates into the rounded return, risk and beta columns."""
    cols = [F.col("scheme_code"), F.col("as_of")]
    for years, gate in p.history_gates:
        start = F.col(f"start_{years}y")
        ok = (F.col("n_rows") >= gate) & start.isNotNull() & (start > 0)
        ratio = F.col("last_nav") / start
        cols.append(F.when(ok, _r((ratio - 1) * 100)).alias(f"return_{years}y"))
    for years, gate in p.history_gates:
        start = F.col(f"start_{years}y")
        ok = (F.col("n_rows") >= gate) & start.isNotNull() & (start > 0)
        ratio = F.col("last_nav") / start
        cols.append(F.when(ok, _r((F.pow(ratio, 1.0 / years) - 1) * 100)).alias(f"cagr_{years}y"))
    enough = F.col("n_win") >= p.min_window_returns
    sqrt_days = math.sqrt(p.trading_days)
    cols.append(F.when(enough, _r(F.col("sd_r") * sqrt_days * 100)).alias("std_dev_1y"))
    cols.append(F.when(F.col("n_rows") >= 2, _r(F.col("min_dd") * 100)).alias("max_drawdown"))
    sharpe = F.try_divide(F.col("mean_x"), F.when(F.col("sd_x") != 0, F.col("sd_x"))) * sqrt_days
    cols.append(F.when(enough, _r(sharpe)).alias("sharpe_ratio"))
    sortino = F.try_divide(F.col("mean_x") * p.trading_days, F.sqrt("down_x2") * sqrt_days)
    cols.append(F.when(enough, _r(sortino)).alias("sortino_ratio"))
    cols.append(F.when(F.col("n_pairs") >= p.min_common_days, _r(F.col("slope"))).alias("beta"))
    return agg.select(*cols)


def add_alpha_treynor(m: DataFrame, bench: DataFrame | None, p: Params,
                      join_on: list[str] | None = None) -> DataFrame:
    """Treynor from rounded CAGR and beta; alpha on the longest horizon both have.

    ``bench`` holds the benchmark's rounded CAGRs: one row (attached as
    scalar subqueries) or one row per ``join_on`` value.
    """
    rf = F.lit(p.risk_free_pct)
    years = [y for y, _ in p.history_gates]
    if bench is None:
        bcols = {y: F.lit(None).cast("double") for y in years}
        df = m
    elif join_on:
        b = bench.select(*join_on, *[F.col(f"cagr_{y}y").alias(f"__b{y}") for y in years])
        df = m.join(F.broadcast(b), join_on, "left")
        bcols = {y: F.col(f"__b{y}") for y in years}
    else:
        df = m
        # One struct-valued scalar subquery: the benchmark row is computed once.
        b = bench.select(F.struct(*[F.col(f"cagr_{y}y").alias(f"c{y}") for y in years])).scalar()
        bcols = {y: b.getField(f"c{y}") for y in years}
    beta = F.col("beta")
    # The deviation is null where the last year holds too few returns for any risk-adjusted ratio.
    treynor = F.when(F.col("std_dev_1y").isNotNull() & (beta != 0), _r((F.col("cagr_1y") - rf) / beta))
    alpha = None
    for y in sorted(years, reverse=True):
        cond = F.col(f"cagr_{y}y").isNotNull() & bcols[y].isNotNull()
        val = F.col(f"cagr_{y}y") - (rf + beta * (bcols[y] - rf))
        alpha = F.when(cond, val) if alpha is None else alpha.when(cond, val)
    alpha = F.when(beta.isNotNull(), _r(alpha))
    out = df.withColumn("treynor_ratio", treynor).withColumn("alpha", alpha)
    return out.select("scheme_code", "as_of", *METRIC_COLUMNS)


def point_metrics(enriched: DataFrame, p: Params) -> DataFrame:
    """Metrics per fund as of ``p.as_of`` or, by default, each fund's own last date."""
    if p.as_of is not None:
        as_of = F.lit(p.as_of)
    else:
        as_of = F.max("date").over(Window.partitionBy("scheme_code"))
    rows = enriched.withColumn("as_of", as_of).where(F.col("date") <= F.col("as_of"))
    agg = rows.groupBy("scheme_code", "as_of").agg(*metric_aggregates(p))
    return finish_metrics(agg, p)


def fund_metrics(series: DataFrame, p: Params, bench_series: DataFrame | None = None) -> DataFrame:
    """All thirteen metrics per fund of ``series`` as one returns-fact row.

    ``bench_series`` is the benchmark's own NAV series (taken before any fund
    filter); by default it is looked up in ``series``.
    """
    if bench_series is None:
        bench_series = series.where(F.col("scheme_code") == p.benchmark)
    bench_series = bench_series.select("scheme_code", "date", "nav")
    bench_ret = benchmark_returns(daily_returns(bench_series), p.benchmark)
    enriched = enrich_series(series.select("scheme_code", "date", "nav"), bench_ret)
    m = point_metrics(enriched, p)
    bench_m = point_metrics(enrich_series(bench_series, bench_ret), p)
    return add_alpha_treynor(m, bench_m, p)


def split_metrics(metrics: DataFrame, columns) -> DataFrame:
    return metrics.select("scheme_code", "as_of", *columns)


STATE = ("as_of", "last_nav", "n_rows", "peak", "min_dd", "n_pairs", "mean_bench", "mean_fund", "sxx", "sxy")


def whole_state(enriched: DataFrame) -> DataFrame:
    """What later days need to know of a fund's whole history: one row a fund, with the columns ``STATE``."""
    pair = ("r", "r_bench")
    return enriched.groupBy("scheme_code").agg(
        F.max("date").alias("as_of"), F.max_by("nav", "date").alias("last_nav"), F.count("*").alias("n_rows"),
        F.max(F.when(F.col("rn") >= 2, F.col("nav"))).alias("peak"), F.min("dd").alias("min_dd"), F.regr_count(*pair).alias("n_pairs"),
        F.regr_avgx(*pair).alias("mean_bench"), F.regr_avgy(*pair).alias("mean_fund"), F.regr_sxx(*pair).alias("sxx"),
        F.regr_sxy(*pair).alias("sxy"))


def advanced_state(state: DataFrame, later: DataFrame, bench_returns: DataFrame) -> DataFrame:
    """``state`` of the funds in ``later``, moved on by their rows there, which are all dated after the state's.

    The peak and the regression's sums of the new days are joined to those of the days before.
    """
    seed = state.select("scheme_code", F.col("as_of").alias("date"), F.col("last_nav").alias("nav"))
    rows = later.select("scheme_code", "date", "nav").unionByName(seed.join(later.select("scheme_code").distinct(), "scheme_code", "left_semi"))
    old = state.select("scheme_code", *[F.col(c).alias(f"old_{c}") for c in STATE])
    run = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.join(old, "scheme_code").withColumn("r", F.col("nav") / F.lag("nav").over(series_window()) - 1)
            .where("date > old_as_of").withColumn("peak", F.greatest("old_peak", F.max("nav").over(run)))
            .join(F.broadcast(bench_returns), "date", "left"))
    new = whole_state(rows.withColumn("rn", F.lit(2)).withColumn("dd", F.col("nav") / F.col("peak") - 1)).join(old, "scheme_code")
    n1, n2 = F.col("old_n_pairs"), F.col("n_pairs")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    n = F.when(n1 + n2 > 0, n1 + n2)
    share = n1 * n2 / n
    apart = {c: zero(f"mean_{c}") - zero(f"old_mean_{c}") for c in ("bench", "fund")}
    mean = lambda c: (zero(f"mean_{c}") * n2 + zero(f"old_mean_{c}") * n1) / n
    return new.select(
        "scheme_code", "as_of", "last_nav", (F.col("n_rows") + F.col("old_n_rows")).alias("n_rows"), F.greatest("peak", "old_peak").alias("peak"),
        F.least("min_dd", "old_min_dd").alias("min_dd"), (n1 + n2).alias("n_pairs"), mean("bench").alias("mean_bench"), mean("fund").alias("mean_fund"),
        (zero("sxx") + zero("old_sxx") + apart["bench"] * apart["bench"] * share).alias("sxx"),
        (zero("sxy") + zero("old_sxy") + apart["bench"] * apart["fund"] * share).alias("sxy"))


def metrics_from_state(state: DataFrame, recent: DataFrame, p: Params) -> DataFrame:
    """All metrics but alpha and the Treynor ratio from ``state`` and the rows of ``recent``.

    ``recent`` needs each fund's rows of the trailing year and those near the starts of the trailing returns; more do no harm.
    """
    rows = recent.select("scheme_code", "date", "nav").join(state.select("scheme_code", "as_of"), "scheme_code").where("date <= as_of")
    w = series_window()
    rows = (rows.withColumn("prev_date", F.lag("date").over(w)).withColumn("r", F.col("nav") / F.lag("nav").over(w) - 1)
            .withColumn("dd", F.lit(None).cast("double")).withColumn("r_bench", F.lit(None).cast("double")))
    known = ("n_rows", "last_nav", "min_dd", "slope", "n_pairs")
    windows = rows.groupBy("scheme_code", "as_of").agg(*metric_aggregates(p)).drop(*known)
    slope = F.try_divide("sxy", F.when(F.col("sxx") != 0, F.col("sxx"))).alias("slope")
    return finish_metrics(windows.join(state.select("scheme_code", slope, *[c for c in known if c != "slope"]), "scheme_code"), p)


def _running_state(enriched: DataFrame) -> DataFrame:
    """Per row: the whole-history aggregates of its fund up to and including that row.

    Row count, lowest drawdown and the benchmark regression grow with the
    history, so they are running window aggregates over the fund's rows
    (one sort per fund), read off at the last row on or before a month end.
    """
    run = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return enriched.select(
        "scheme_code", "date", "nav", "prev_date", "r",
        F.count(F.lit(1)).over(run).alias("n_rows"),
        F.min("dd").over(run).alias("min_dd"),
        F.regr_slope("r", "r_bench").over(run).alias("slope"),
        F.regr_count("r", "r_bench").over(run).alias("n_pairs"),
    )


def _month_end_grid(series: DataFrame, until: DataFrame | None = None) -> DataFrame:
    """``(scheme_code, as_of)``: each fund's month ends from its first month to the last month of ``until``, or of all series."""
    last = (series if until is None else until).agg(F.max("date")).scalar()
    first = series.groupBy("scheme_code").agg(F.min("date").alias("first"))
    months = F.sequence(F.trunc("first", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return first.select("scheme_code", F.explode(months).alias("m")).select(
        "scheme_code", F.last_day("m").alias("as_of"))


def _month_end_state(state: DataFrame, grid: DataFrame) -> DataFrame:
    """Running state of the last row on or before each month end of the grid.

    The last row of each month is picked by an aggregate; months without a
    row carry the previous month's state forward.
    """
    fields = ["date", "nav", "n_rows", "min_dd", "slope", "n_pairs"]
    per_month = state.groupBy("scheme_code", F.last_day("date").alias("as_of")).agg(
        F.max_by(F.struct(*fields), F.col("date")).alias("s"))
    by_month = Window.partitionBy("scheme_code").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_month, ["scheme_code", "as_of"], "left").select(
        "scheme_code", "as_of", F.last("s", ignorenulls=True).over(by_month).alias("s"))
    return filled.select(
        "scheme_code", "as_of", F.col("s.nav").alias("last_nav"), F.col("s.n_rows").alias("n_rows"),
        F.col("s.min_dd").alias("min_dd"), F.col("s.slope").alias("slope"), F.col("s.n_pairs").alias("n_pairs"))


def _month_end_windows(state: DataFrame, p: Params) -> DataFrame:
    """Trailing-year return statistics at every month end.

    A return dated ``d`` with previous date ``prev`` lies in the window of
    month end ``M`` when ``M >= d`` and ``M - window <= prev``: about twelve
    month ends per return, so each return is copied to those month ends only
    and the statistics are plain grouped aggregates.
    """
    rets = state.where(F.col("prev_date").isNotNull()).select("scheme_code", "date", "prev_date", "r")
    lo = F.trunc("date", "month")
    hi = F.trunc(F.date_add("prev_date", p.trailing_window_days), "month")
    months = F.sequence(lo, F.greatest(lo, hi), F.expr("interval 1 month"))
    spread = rets.select("scheme_code", "prev_date", "r", F.explode(months).alias("m")).select(
        "scheme_code", "prev_date", "r", F.last_day("m").alias("as_of"))
    spread = spread.where(F.col("prev_date") >= F.date_sub("as_of", p.trailing_window_days))
    r = F.col("r")
    x = r - F.lit(p.risk_free_pct / 100.0 / p.trading_days)
    return spread.groupBy("scheme_code", "as_of").agg(
        F.count(r).alias("n_win"), F.stddev_samp(r).alias("sd_r"), F.avg(x).alias("mean_x"),
        F.stddev_samp(x).alias("sd_x"), F.avg(F.when(x < 0, x * x)).alias("down_x2"))


def _month_end_starts(series: DataFrame, grid: DataFrame, p: Params) -> DataFrame:
    """Look-back start NAVs for every horizon at every month end.

    Each NAV row can serve only targets within the tolerance of its date,
    so it is keyed by the (at most four) months those targets fall in and
    joined to the grid's targets of the same fund and month.
    """
    tol = p.lookback_tolerance_days
    target_rows = []
    for years, _gate in p.history_gates:
        target_rows.append(grid.select("scheme_code", "as_of", F.lit(years).alias("years"),
                                       F.add_months("as_of", -12 * years).alias("target")))
    targets = target_rows[0]
    for t in target_rows[1:]:
        targets = targets.unionByName(t)
    targets = targets.withColumn("tm", F.trunc("target", "month"))
    near = series.select("scheme_code", "date", "nav", F.explode(F.sequence(
        F.trunc(F.date_sub("date", tol), "month"), F.trunc(F.date_add("date", tol), "month"),
        F.expr("interval 1 month"))).alias("tm"))
    j = targets.join(near, ["scheme_code", "tm"], "inner").where(
        F.abs(F.datediff("date", "target")) <= tol)
    starts = j.groupBy("scheme_code", "as_of", "years").agg(
        asof_lookback(F.col("nav"), F.col("date"), F.col("target"), tol).alias("start"))
    return starts.groupBy("scheme_code", "as_of").agg(
        *[F.max(F.when(F.col("years") == y, F.col("start"))).alias(f"start_{y}y") for y, _ in p.history_gates])


def month_end_metrics(series: DataFrame, p: Params, bench_series: DataFrame | None = None) -> DataFrame:
    """The thirteen metrics of every fund at every calendar month end of its history.

    Equal to running :func:`fund_metrics` once per month end with that
    ``as_of``, without re-reading each fund's history once per month:
    whole-history figures come from running windows, trailing-year figures
    from returns copied to the twelve or so month ends whose window holds
    them, and look-back starts from a join keyed by fund and target month.
    The benchmark's own metrics at the same month end feed alpha.
    """
    if bench_series is None:
        bench_series = series.where(F.col("scheme_code") == p.benchmark)
    bench_series = bench_series.select("scheme_code", "date", "nav")
    bench_ret = benchmark_returns(daily_returns(bench_series), p.benchmark)
    series = series.select("scheme_code", "date", "nav")
    state = _running_state(enrich_series(series, bench_ret))
    grid = _month_end_grid(series)
    agg = (_month_end_state(state, grid)
           .join(_month_end_windows(state, p), ["scheme_code", "as_of"], "left")
           .join(_month_end_starts(series, grid, p), ["scheme_code", "as_of"], "left"))
    m = finish_metrics(agg, p)
    bench_state = _running_state(enrich_series(bench_series, bench_ret))
    bench_grid = _month_end_grid(bench_series, until=series)
    bench_agg = (_month_end_state(bench_state, bench_grid)
                 .join(_month_end_windows(bench_state, p), ["scheme_code", "as_of"], "left")
                 .join(_month_end_starts(bench_series, bench_grid, p), ["scheme_code", "as_of"], "left"))
    bench_m = finish_metrics(bench_agg, p)
    return add_alpha_treynor(m, bench_m, p, join_on=["as_of"])
