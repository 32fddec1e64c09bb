-- SIP amount and count per calendar month, plus a grand-total row with a null month.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(38, 2)) AS sip_amount,
       count(*) AS sip_count
FROM fact_transactions WHERE transaction_type = 'SIP' GROUP BY 1
UNION ALL
SELECT NULL, CAST(sum(amount) AS DECIMAL(38, 2)), count(*) FROM fact_transactions WHERE transaction_type = 'SIP'
