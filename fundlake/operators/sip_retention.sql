-- Investors of each starting month that pay a plan in every later month, and the amounts.
WITH sip AS (
    SELECT investor_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount FROM fact_transactions
    WHERE transaction_type = 'SIP'
), started AS (
    SELECT investor_id, min(month) AS cohort_month FROM sip GROUP BY 1
), months AS (
    SELECT DISTINCT cohort_month, CAST(unnest(generate_series(cohort_month,
        CAST((SELECT date_trunc('month', max(transaction_date)) FROM fact_transactions) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM started
)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.month) AS INTEGER) AS month_no,
       count(DISTINCT s.investor_id) AS cohort_size, count(DISTINCT p.investor_id) AS active_investors,
       count(DISTINCT p.investor_id) * 100.0 / count(DISTINCT s.investor_id) AS retention_pct,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38, 2)) AS sip_amount
FROM months m JOIN started s USING (cohort_month) LEFT JOIN sip p ON p.investor_id = s.investor_id AND p.month = m.month
GROUP BY m.cohort_month, m.month
