-- Funds with a Sharpe ratio, leaving out the benchmark.
SELECT scheme_code, fund_name, sharpe_ratio FROM fund_performance
WHERE sharpe_ratio IS NOT NULL AND scheme_code <> '^NIDX50'
