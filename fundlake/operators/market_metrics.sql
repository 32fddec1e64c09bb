-- Beta and Jensen's alpha per quoted fund.
SELECT scheme_code, as_of, beta, alpha FROM fund_metrics
