-- Sharpe, Sortino and Treynor ratios per quoted fund.
SELECT scheme_code, as_of, sharpe_ratio, sortino_ratio, treynor_ratio FROM fund_metrics
