-- Rows, tickers and outliers of each cleaned NAV source.
SELECT 'quotes' AS label, count(*) AS rows, count(DISTINCT ticker) AS tickers, count(*) FILTER (WHERE is_outlier) AS outliers
FROM clean_quotes
UNION ALL
SELECT 'feed', count(*), count(DISTINCT ticker), count(*) FILTER (WHERE is_outlier) FROM clean_feed_nav
