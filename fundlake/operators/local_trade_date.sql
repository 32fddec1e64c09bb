-- Ingested quotes with the quote instant replaced by its Asia/Kolkata calendar date.
SELECT ticker, CAST(timezone('Asia/Kolkata', date) AS DATE) AS date, open, high, low, close, adj_close, volume,
       dividends, stock_splits, fund_name, source, fetch_timestamp
FROM quote_ingest
