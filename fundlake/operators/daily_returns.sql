-- Simple daily return between consecutive NAV rows of each quoted fund.
WITH feed_codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
), series AS (
    SELECT n.scheme_code, make_date(n.date_key // 10000, (n.date_key // 100) % 100, n.date_key % 100) AS date,
           CAST(n.nav AS DOUBLE) AS nav
    FROM fact_nav n JOIN quote_tickers t ON n.scheme_code = t.ticker
    WHERE t.source IN ('yahoo_etf', 'yahoo_benchmark') AND n.scheme_code NOT IN (SELECT scheme_code FROM feed_codes)
), r AS (
    SELECT scheme_code, date, lag(date) OVER w AS prev_date, nav / lag(nav) OVER w - 1 AS r
    FROM series WINDOW w AS (PARTITION BY scheme_code ORDER BY date)
)
SELECT * FROM r WHERE prev_date IS NOT NULL
