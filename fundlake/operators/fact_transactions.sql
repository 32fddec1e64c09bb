-- Transaction facts: one row per content hash, the earliest landed row winning.
WITH codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
    UNION SELECT ticker FROM quote_tickers
), valid AS (
    SELECT *, sha256(concat_ws('|', investor_id, scheme_code, strftime(transaction_date, '%Y-%m-%d'),
                                CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR), transaction_type)) AS transaction_hash
    FROM clean_transactions
    WHERE transaction_type <> 'Unknown'
      AND CAST(transaction_date AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
      AND scheme_code IN (SELECT scheme_code FROM codes)
)
SELECT transaction_hash,
       arg_min(investor_id, batch_date) AS investor_id, arg_min(scheme_code, batch_date) AS scheme_code,
       CAST(arg_min(transaction_date, batch_date) AS DATE) AS transaction_date,
       arg_min(transaction_type, batch_date) AS transaction_type,
       CAST(arg_min(amount, batch_date) AS DECIMAL(18, 2)) AS amount,
       CAST(arg_min(units, (batch_date, units, nav_at_transaction)) AS DECIMAL(18, 4)) AS units,
       CAST(arg_min(nav_at_transaction, (batch_date, units, nav_at_transaction)) AS DECIMAL(18, 4)) AS nav_at_transaction
FROM valid GROUP BY transaction_hash
