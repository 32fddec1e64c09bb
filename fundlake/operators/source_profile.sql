-- One profile row per landed NAV source.
SELECT 'feed' AS label, count(*) AS rows, count(DISTINCT scheme_code) AS distinct_codes,
       count(DISTINCT CASE WHEN amc <> '' THEN amc END) AS distinct_houses,
       count(DISTINCT CASE WHEN scheme_type <> '' THEN scheme_type END) AS distinct_types,
       min(date) AS min_date, max(date) AS max_date, min(nav) AS min_nav, max(nav) AS max_nav,
       count(*) FILTER (WHERE nav IS NULL) AS null_nav
FROM nav_feed_parse
UNION ALL
SELECT 'quotes', count(*), count(DISTINCT ticker), NULL, NULL,
       min(CAST(timezone('Asia/Kolkata', date) AS DATE)), max(CAST(timezone('Asia/Kolkata', date) AS DATE)),
       min(close), max(close), count(*) FILTER (WHERE close IS NULL)
FROM quote_ingest
