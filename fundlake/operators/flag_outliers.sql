-- Trimmed quotes with the per-ticker z-score outlier flag on close.
WITH s AS (
    SELECT *, avg(close) OVER (PARTITION BY ticker) AS m, stddev_samp(close) OVER (PARTITION BY ticker) AS sd
    FROM drop_trailing_null
)
SELECT ticker, date, open, high, low, close, adj_close, volume, dividends, stock_splits, fund_name, source,
       fetch_timestamp, coalesce(abs((close - m) / nullif(sd, 0)) > 5, false) AS is_outlier
FROM s
