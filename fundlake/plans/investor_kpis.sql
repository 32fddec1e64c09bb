-- Investors, investors with a SIP, redemption rate and average investment per investor.
WITH t AS (
    SELECT count(DISTINCT investor_id) FILTER (WHERE transaction_type = 'SIP') AS sip_inv,
           sum(amount) FILTER (WHERE transaction_type = 'Redemption') AS red, sum(amount) AS total,
           sum(amount) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS inv
    FROM fact_transactions
), d AS (SELECT count(*) AS n FROM investor_segmentation)
SELECT d.n AS total_investors, t.sip_inv AS investors_with_sip,
       CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0 ELSE CAST(coalesce(t.red, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END
           AS redemption_rate_pct,
       CASE WHEN d.n > 0 THEN CAST(coalesce(t.inv, 0) AS DOUBLE) / d.n END AS avg_investment_per_investor
FROM t, d
