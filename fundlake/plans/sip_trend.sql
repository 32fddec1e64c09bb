-- Monthly SIP inflow with gaps filled, growth from the previous calendar month and running investment.
WITH monthly AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           sum(amount) FILTER (WHERE transaction_type = 'SIP') AS sip,
           sum(amount) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS inv
    FROM fact_transactions GROUP BY 1
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly
), g AS (
    SELECT months.month, sip, inv, lag(sip) OVER (ORDER BY months.month) AS prev
    FROM months LEFT JOIN monthly USING (month)
)
SELECT month, CAST(sip AS DECIMAL(38, 2)) AS sip_inflow,
       CASE WHEN prev IS NOT NULL AND prev <> 0
            THEN (CAST(coalesce(sip, 0) AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100 END AS sip_growth_pct,
       CAST(coalesce(sum(inv) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38, 2)) AS cumulative_invested
FROM g
