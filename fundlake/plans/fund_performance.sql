-- Metrics rows with a 1-year CAGR or volatility, with fund, house and category context.
SELECT m.scheme_code, f.fund_name, f.base_fund_name, f.plan_type, f.option_type, f.source, f.is_benchmark,
       f.amc_name, a.amc_short_name, c.structure_type, c.asset_class, c.sub_category, m.as_of,
       m.return_1y, m.return_3y, m.return_5y, m.cagr_1y, m.cagr_3y, m.cagr_5y, m.std_dev_1y, m.max_drawdown,
       m.sharpe_ratio, m.sortino_ratio, m.treynor_ratio, m.alpha, m.beta
FROM fund_metrics m JOIN dim_fund f USING (scheme_code)
LEFT JOIN dim_amc a ON f.amc_name = a.amc_name
LEFT JOIN (SELECT d.scheme_code, c.* FROM dim_fund d JOIN (
             SELECT DISTINCT scheme_code, raw FROM (
               SELECT scheme_code, arg_max(scheme_type, (date, prio)) AS raw FROM (
                 SELECT scheme_code, date, 1 AS prio, scheme_type FROM nav_feed_parse
                 UNION ALL SELECT scheme_code, date, 2, scheme_type FROM nav_history_merge) GROUP BY 1)) r
           USING (scheme_code) JOIN dim_category c ON c.raw_category = r.raw) c USING (scheme_code)
WHERE m.cagr_1y IS NOT NULL OR m.std_dev_1y IS NOT NULL
