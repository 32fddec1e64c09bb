-- Local-date quotes without each ticker's unsettled last row.
WITH q AS (SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date FROM local_trade_date)
SELECT ticker, date, open, high, low, close, adj_close, volume, dividends, stock_splits, fund_name, source,
       fetch_timestamp
FROM q WHERE NOT (date = last_date AND close IS NULL)
