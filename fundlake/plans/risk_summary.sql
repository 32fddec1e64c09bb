-- Funds with a one-year volatility, their risk metrics and a five-level risk tier.
SELECT m.scheme_code, f.fund_name, f.amc_name, f.sub_category, m.as_of, m.std_dev_1y, m.max_drawdown,
       m.sharpe_ratio, m.sortino_ratio, m.beta, m.alpha,
       CASE WHEN m.std_dev_1y < 5 THEN 'Very Low' WHEN m.std_dev_1y < 10 THEN 'Low'
            WHEN m.std_dev_1y < 18 THEN 'Medium' WHEN m.std_dev_1y < 30 THEN 'High' ELSE 'Very High' END AS risk_tier
FROM fund_metrics m JOIN dim_fund f USING (scheme_code)
WHERE m.std_dev_1y IS NOT NULL
