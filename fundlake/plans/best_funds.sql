-- Base name and value of the best 5-year CAGR and of the best Sharpe ratio; ties to the lowest fund key.
WITH j AS (
    SELECT coalesce(f.base_fund_name, f.fund_name) AS name, f.fund_key, m.cagr_5y, m.sharpe_ratio
    FROM fund_metrics m JOIN dim_fund f USING (scheme_code)
)
SELECT (SELECT arg_max(name, (cagr_5y, -fund_key)) FROM j WHERE cagr_5y IS NOT NULL) AS best_cagr_5y_fund,
       (SELECT max(cagr_5y) FROM j) AS best_cagr_5y,
       (SELECT arg_max(name, (sharpe_ratio, -fund_key)) FROM j WHERE sharpe_ratio IS NOT NULL) AS best_sharpe_fund,
       (SELECT max(sharpe_ratio) FROM j) AS best_sharpe
