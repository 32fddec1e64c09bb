-- NAV facts without a fund and transaction facts without an investor.
SELECT 'nav_without_fund' AS "check", count(*) AS orphans FROM fact_nav
WHERE scheme_code NOT IN (SELECT scheme_code FROM dim_fund)
UNION ALL
SELECT 'transactions_without_investor', count(*) FROM fact_transactions
WHERE investor_id NOT IN (SELECT investor_id FROM investor_segmentation)
