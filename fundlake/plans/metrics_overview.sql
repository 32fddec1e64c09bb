-- Rounded performance overview with the risk-return flag.
SELECT scheme_code, fund_name, as_of, round(cagr_1y, 2) AS cagr_1y, round(cagr_3y, 2) AS cagr_3y,
       round(cagr_5y, 2) AS cagr_5y, round(std_dev_1y, 2) AS std_dev_1y, round(max_drawdown, 2) AS max_drawdown,
       round(sharpe_ratio, 2) AS sharpe_ratio, round(beta, 2) AS beta,
       cagr_1y IS NOT NULL AND std_dev_1y IS NOT NULL AS in_risk_return
FROM fund_performance
