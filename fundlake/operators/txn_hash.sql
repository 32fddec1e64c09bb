-- Cleaned transactions of a known type with their content hash.
SELECT investor_id, scheme_code, transaction_date, amount, transaction_type, batch_date,
       sha256(concat_ws('|', investor_id, scheme_code, strftime(transaction_date, '%Y-%m-%d'),
                        CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR), transaction_type)) AS transaction_hash
FROM clean_transactions WHERE transaction_type <> 'Unknown'
