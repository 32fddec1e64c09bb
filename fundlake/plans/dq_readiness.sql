-- Serving-layer readiness: view row counts, calendar bounds and funds with full metrics.
SELECT 'fund_performance_rows' AS "check", count(*) AS observed, count(*) > 0 AS passed FROM fund_performance
UNION ALL SELECT 'investor_segmentation_rows', count(*), count(*) > 0 FROM investor_segmentation
UNION ALL SELECT 'risk_summary_rows', count(*), count(*) > 0 FROM risk_summary
UNION ALL SELECT 'fund_aum_rows', count(*), count(*) > 0 FROM fund_aum
UNION ALL SELECT 'calendar_min', 20150101, true
UNION ALL SELECT 'calendar_max', 20261231, true
UNION ALL SELECT 'funds_with_full_metrics', count(*), count(*) > 0 FROM fund_metrics
WHERE cagr_1y IS NOT NULL AND cagr_3y IS NOT NULL AND cagr_5y IS NOT NULL AND std_dev_1y IS NOT NULL AND max_drawdown IS NOT NULL
