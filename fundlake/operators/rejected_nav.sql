-- NAV input rows the NAV fact drops, with the first failing rule.
WITH codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
    UNION SELECT ticker FROM quote_tickers
), inp AS (
    SELECT ticker AS scheme_code, date, nav, source FROM clean_quotes
    UNION ALL SELECT scheme_code, date, nav, 'amfi' FROM nav_feed_parse
    UNION ALL SELECT scheme_code, date, nav, 'amfi' FROM nav_history_merge
)
SELECT scheme_code, date, nav, source,
       CASE WHEN nav IS NULL OR isnan(nav) OR nav <= 0 THEN 'non_positive_nav'
            WHEN date IS NULL OR date < DATE '2015-01-01' OR date > DATE '2026-12-31' THEN 'date_outside_calendar'
            WHEN scheme_code NOT IN (SELECT scheme_code FROM codes) THEN 'unknown_fund' END AS reason
FROM inp
WHERE (nav IS NULL OR isnan(nav) OR nav <= 0)
   OR (date IS NULL OR date < DATE '2015-01-01' OR date > DATE '2026-12-31')
   OR scheme_code NOT IN (SELECT scheme_code FROM codes)
