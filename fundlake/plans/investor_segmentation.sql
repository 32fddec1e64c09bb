-- Per investor of the dimension: invested, redeemed, net, funds traded and counts by type.
WITH ids AS (
    SELECT DISTINCT investor_id FROM clean_transactions
), inv AS (
    SELECT i.investor_id, a.age_group, a.city, a.state,
           CASE WHEN trim(a.risk_profile, E' \t\n\x0B\f\r') IN ('Conservative', 'Moderate', 'Aggressive')
                THEN trim(a.risk_profile, E' \t\n\x0B\f\r') END AS risk_profile,
           CASE WHEN trim(a.investor_segment, E' \t\n\x0B\f\r') IN ('Retail', 'HNI', 'Institutional')
                THEN trim(a.investor_segment, E' \t\n\x0B\f\r') END AS investor_segment
    FROM ids i LEFT JOIN investor_attrs a ON i.investor_id = a.investor_id
), agg AS (
    SELECT investor_id,
           sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount ELSE 0 END) AS inv,
           sum(CASE WHEN transaction_type = 'Redemption' THEN amount ELSE 0 END) AS red,
           count(DISTINCT scheme_code) AS funds,
           count(*) FILTER (WHERE transaction_type = 'SIP') AS sips,
           count(*) FILTER (WHERE transaction_type = 'Lumpsum') AS lumps,
           count(*) FILTER (WHERE transaction_type = 'Redemption') AS reds, count(*) AS n
    FROM fact_transactions GROUP BY investor_id
)
SELECT inv.*, CAST(coalesce(agg.inv, 0) AS DECIMAL(38, 2)) AS total_invested,
       CAST(coalesce(agg.red, 0) AS DECIMAL(38, 2)) AS total_redeemed,
       CAST(coalesce(agg.inv, 0) - coalesce(agg.red, 0) AS DECIMAL(38, 2)) AS net_invested,
       coalesce(funds, 0) AS active_funds, coalesce(sips, 0) AS sip_count, coalesce(lumps, 0) AS lumpsum_count,
       coalesce(reds, 0) AS redemption_count, coalesce(n, 0) AS total_txn_count
FROM inv LEFT JOIN agg USING (investor_id)
