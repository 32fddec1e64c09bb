"""Tunable constants of the warehouse, each with its business default."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Transaction types accepted by the transaction fact.
TXN_TYPES = ("SIP", "Lumpsum", "Redemption")
# Allowed investor attribute values.
RISK_PROFILES = ("Conservative", "Moderate", "Aggressive")
INVESTOR_SEGMENTS = ("Retail", "HNI", "Institutional")
# Fund-dimension source labels.
FEED_SOURCE = "amfi"
ETF_SOURCE = "yahoo_etf"
BENCHMARK_SOURCE = "yahoo_benchmark"
FUND_SOURCES = (FEED_SOURCE, ETF_SOURCE, BENCHMARK_SOURCE)

# The thirteen metric columns of the returns fact, in table order.
RETURN_COLUMNS = ("return_1y", "return_3y", "return_5y", "cagr_1y", "cagr_3y", "cagr_5y")
RISK_COLUMNS = ("std_dev_1y", "max_drawdown")
RISK_ADJUSTED_COLUMNS = ("sharpe_ratio", "sortino_ratio", "treynor_ratio")
MARKET_COLUMNS = ("alpha", "beta")
METRIC_COLUMNS = RETURN_COLUMNS + RISK_COLUMNS + RISK_ADJUSTED_COLUMNS + MARKET_COLUMNS


@dataclass(frozen=True)
class Params:
    """Run parameters.  Defaults are the production settings."""

    local_tz: str = "Asia/Kolkata"
    calendar_start: dt.date = dt.date(2015, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    fiscal_year_start_month: int = 4
    risk_free_pct: float = 6.5
    trading_days: int = 252
    # (years, rows of history required) for trailing returns and CAGR.
    history_gates: tuple[tuple[int, int], ...] = ((1, 200), (3, 550), (5, 1000))
    lookback_tolerance_days: int = 30
    trailing_window_days: int = 365
    min_window_returns: int = 50
    benchmark: str = "^NIDX50"
    min_common_days: int = 100
    z_threshold: float = 5.0
    quote_sources: tuple[str, ...] = (ETF_SOURCE, BENCHMARK_SOURCE)
    metric_sources: tuple[str, ...] = (ETF_SOURCE, BENCHMARK_SOURCE)
    fund_codes: tuple[str, ...] | None = None
    as_of: dt.date | None = None
    # Freshness limits in days.
    quotes_max_age: int = 5
    feed_max_age: int = 3
    transactions_max_age: int = 60
    equity_pool_min: int = 30
    # Injected current date for freshness checks; None means today.
    now: dt.date | None = None
    # Lines per block in the parallel forward fill of feed files.
    feed_block_lines: int = 4096
    # Hash buckets used to number large dimensions in parallel.
    key_buckets: int = 1024
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)

    @property
    def today(self) -> dt.date:
        return self.now or dt.date.today()
