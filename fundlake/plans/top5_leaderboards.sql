-- Best 5-year CAGR with a tier, lowest volatility, and largest amount invested: five rows each.
WITH c5 AS (
    SELECT scheme_code AS code, cagr_5y AS value,
           CASE WHEN cagr_5y < 10 THEN 'Low' WHEN cagr_5y < 18 THEN 'Medium' ELSE 'High' END AS tier
    FROM fund_performance WHERE cagr_5y IS NOT NULL ORDER BY cagr_5y DESC, scheme_code LIMIT 5
), vol AS (
    SELECT scheme_code AS code, std_dev_1y AS value, risk_tier AS tier
    FROM risk_summary ORDER BY std_dev_1y, scheme_code LIMIT 5
), inv AS (
    SELECT investor_id AS code, CAST(total_invested AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS tier
    FROM investor_segmentation ORDER BY total_invested DESC, investor_id LIMIT 5
)
SELECT 'cagr_5y' AS board, CAST(row_number() OVER (ORDER BY value DESC, code) AS INTEGER) AS rank_pos, code, value, tier FROM c5
UNION ALL
SELECT 'low_volatility', CAST(row_number() OVER (ORDER BY value, code) AS INTEGER), code, value, tier FROM vol
UNION ALL
SELECT 'invested', CAST(row_number() OVER (ORDER BY value DESC, code) AS INTEGER), code, value, tier FROM inv
