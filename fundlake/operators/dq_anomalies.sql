-- Quote rows whose per-ticker z-score of close exceeds 5, after the trailing null drop.
WITH q AS (
    SELECT *, CAST(timezone('Asia/Kolkata', date) AS DATE) AS d FROM quote_ingest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY d DESC) AS rn FROM q
), kept AS (
    SELECT * FROM ranked WHERE NOT (rn = 1 AND close IS NULL)
), z AS (
    SELECT ticker, d AS date, close,
           (close - avg(close) OVER (PARTITION BY ticker)) / nullif(stddev_samp(close) OVER (PARTITION BY ticker), 0) AS z_score
    FROM kept
)
SELECT * FROM z WHERE abs(z_score) > 5
