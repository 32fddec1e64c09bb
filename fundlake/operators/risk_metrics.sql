-- One-year volatility and maximum drawdown per quoted fund.
SELECT scheme_code, as_of, std_dev_1y, max_drawdown FROM fund_metrics
