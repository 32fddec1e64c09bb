-- Monthly SIP holdings per investor, fund and month with running amounts and units.
WITH monthly AS (
    SELECT investor_id, scheme_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           count(*) FILTER (WHERE transaction_type = 'SIP') AS sips,
           sum(amount) FILTER (WHERE transaction_type = 'SIP') AS amt,
           coalesce(sum(coalesce(units, 0)) FILTER (WHERE transaction_type = 'SIP'), 0) AS u,
           coalesce(sum(coalesce(units, 0)) FILTER (WHERE transaction_type = 'Redemption'), 0) AS red
    FROM fact_transactions GROUP BY 1, 2, 3
)
SELECT investor_id, scheme_code, month_start, CAST(amt AS DECIMAL(18, 2)) AS monthly_sip_amount,
       CAST(sum(amt) OVER w AS DECIMAL(18, 2)) AS cumulative_invested,
       CAST(u AS DECIMAL(18, 4)) AS units_purchased,
       CAST(greatest(sum(u - red) OVER w, 0) AS DECIMAL(18, 4)) AS current_units_held
FROM monthly WHERE sips > 0
WINDOW w AS (PARTITION BY investor_id, scheme_code ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
