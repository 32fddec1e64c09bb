-- Cleaned quotes: local trade date, unsettled last row dropped, per-ticker outlier flag.
WITH q AS (
    SELECT *, CAST(timezone('Asia/Kolkata', date) AS DATE) AS d FROM quote_ingest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY d DESC) AS rn FROM q
), kept AS (
    SELECT * FROM ranked WHERE NOT (rn = 1 AND close IS NULL)
), scored AS (
    SELECT *, avg(close) OVER (PARTITION BY ticker) AS m, stddev_samp(close) OVER (PARTITION BY ticker) AS s
    FROM kept
)
SELECT ticker, fund_name AS name, d AS date, close AS nav, open, high, low, volume, source,
       CAST(NULL AS VARCHAR) AS amc, CAST(NULL AS VARCHAR) AS category,
       coalesce(abs((close - m) / nullif(s, 0)) > 5, false) AS is_outlier, fetch_timestamp
FROM scored
