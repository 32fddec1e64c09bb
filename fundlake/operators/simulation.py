"""What portfolios may be worth a year ahead, simulated by drawing days of the past year again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.config import Params

#: Simulated years. The chance of any outcome is then off by about 0.4 points, one standard error.
PATHS = 16384
SEED = 42
#: Holdings simulated at a time, of however many investors: their growth on all paths takes 8 MB.
BLOCK = 64


def drawn_days(n_days: int, length: int) -> np.ndarray:
    """How often each path (a column) draws each day (a row): the same draws wherever they are made."""
    return np.ascontiguousarray(np.random.default_rng(SEED).multinomial(length, np.full(n_days, 1 / n_days), size=PATHS).T, dtype=np.float64)


def portfolio_simulation(holdings: DataFrame, returns: DataFrame, p: Params) -> DataFrame:
    """Start value, percentiles of the value a year ahead and chance of a loss of every investor.

    ``holdings`` has a ``value`` per investor and fund, ``returns`` the funds' daily returns ``r`` of the past year. Funds with
    too few returns are left out. All funds move together: a path draws whole days, on which a fund without a return stands
    still. Rows arrive sorted by investor, of whom one sum per path is kept, however many funds they hold.
    """
    days = [r[0] for r in returns.select("date").distinct().orderBy("date").collect()]  # a year's trading days
    by_day = F.map_from_entries(F.collect_list(F.struct("date", F.log1p("r").alias("log"))))
    funds = returns.groupBy("scheme_code").agg(F.count("*").alias("n"), by_day.alias("by_day")).where(F.col("n") >= p.min_window_returns)
    grown = F.transform(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0.0)))
    held = holdings.where("value > 0").join(funds.select("scheme_code", grown.alias("logs")), "scheme_code")
    started = held.groupBy("investor_id").agg(F.sum("value").cast("decimal(38,8)").alias("start_value"))

    def simulated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws, investor, start, ends = None, None, 0.0, None

        columns = ["investor_id", "value_p05", "value_p50", "value_p95", "loss_chance_pct"]

        def outcome() -> tuple:
            return investor, *np.percentile(ends, [5, 50, 95]), 100 * np.mean(ends < start - 0.01)

        for batch in batches:
            draws = drawn_days(len(days), p.trading_days) if draws is None else draws
            outcomes = []
            for at in range(0, len(batch), BLOCK):
                # All draws are read for each product, so a block serves many small portfolios at once.
                block = batch.iloc[at:at + BLOCK]
                growth, values, owners = np.exp(np.stack(block["logs"].to_list()) @ draws), block["value"].to_numpy(), block["investor_id"].to_numpy()
                cuts = [0, *(np.flatnonzero(owners[1:] != owners[:-1]) + 1), len(block)]
                for low, high in zip(cuts, cuts[1:]):
                    if owners[low] != investor:
                        if ends is not None:
                            outcomes.append(outcome())
                        investor, start, ends = owners[low], 0.0, np.zeros(PATHS)
                    start += values[low:high].sum()
                    ends += values[low:high] @ growth[low:high]
            if outcomes:
                yield pd.DataFrame(outcomes, columns=columns)
        if ends is not None:
            yield pd.DataFrame([outcome()], columns=columns)

    sorted_rows = (held.select("investor_id", F.col("value").cast("double").alias("value"), "logs")
                   .repartition("investor_id").sortWithinPartitions("investor_id"))
    ahead = sorted_rows.mapInPandas(simulated, "investor_id string, value_p05 double, value_p50 double, value_p95 double, loss_chance_pct double")
    return started.join(ahead, "investor_id")
