-- Null count and percentage of each required quote column that has nulls.
WITH c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE ticker IS NULL) AS ticker, count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
           count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
           count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
           count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
           count(*) FILTER (WHERE volume IS NULL) AS volume
    FROM quote_ingest
), u AS (
    UNPIVOT c ON ticker, date, open, high, low, close, volume INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count, round(null_count * 100.0 / n, 2) AS null_pct, false AS missing_column
FROM u WHERE null_count > 0
