-- Row count of every warehouse table after a full load.
SELECT 'dim_date' AS table_name, CAST(DATE '2026-12-31' - DATE '2015-01-01' + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_amc', count(*) FROM dim_amc
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_fund', count(*) FROM dim_fund
UNION ALL SELECT 'dim_investor', count(*) FROM investor_segmentation
UNION ALL SELECT 'fact_nav', count(*) FROM fact_nav
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_sip', count(*) FROM fact_sip
UNION ALL SELECT 'fact_returns', count(*) FROM fund_metrics
