-- Trailing returns and CAGR per quoted fund.
SELECT scheme_code, as_of, return_1y, return_3y, return_5y, cagr_1y, cagr_3y, cagr_5y FROM fund_metrics
