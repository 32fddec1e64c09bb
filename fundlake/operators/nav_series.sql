-- NAV series of the quoted funds from the NAV fact.
WITH feed_codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
)
SELECT n.scheme_code, make_date(n.date_key // 10000, (n.date_key // 100) % 100, n.date_key % 100) AS date,
       CAST(n.nav AS DOUBLE) AS nav, t.source, t.source = 'yahoo_benchmark' AS is_benchmark
FROM fact_nav n JOIN quote_tickers t ON n.scheme_code = t.ticker
WHERE t.source IN ('yahoo_etf', 'yahoo_benchmark') AND n.scheme_code NOT IN (SELECT scheme_code FROM feed_codes)
