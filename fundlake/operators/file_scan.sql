-- Landed transactions read from their Parquet file and typed.
SELECT * FROM clean_transactions
