-- Daily NAV facts: quotes, feed rows and merged history; one row per scheme and day.
WITH feed AS (
    SELECT *, avg(nav) OVER (PARTITION BY scheme_code) AS m, stddev_samp(nav) OVER (PARTITION BY scheme_code) AS s
    FROM nav_feed_parse
), codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
    UNION SELECT ticker FROM quote_tickers
), inp AS (
    SELECT ticker AS scheme_code, date, nav, open, high, low, volume, source, is_outlier,
           3 AS rnk, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
    FROM clean_quotes
    UNION ALL
    SELECT scheme_code, date, nav, NULL, NULL, NULL, NULL, 'amfi',
           coalesce(abs((nav - m) / nullif(s, 0)) > 5, false), 1, file_name, line_no
    FROM feed
    UNION ALL
    SELECT scheme_code, date, nav, NULL, NULL, NULL, NULL, 'amfi', false, 2, NULL, NULL
    FROM nav_history_merge
), good AS (
    SELECT * FROM inp
    WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
      AND date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
      AND scheme_code IN (SELECT scheme_code FROM codes)
), best AS (
    SELECT scheme_code, date,
           arg_max({'nav': nav, 'open': open, 'high': high, 'low': low, 'volume': volume,
                    'source': source, 'is_outlier': is_outlier},
                   {'r': rnk, 'f': coalesce(file_name, ''), 'l': coalesce(line_no, -1)}) AS p
    FROM good GROUP BY scheme_code, date
)
SELECT scheme_code, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
       CAST(p.nav AS DECIMAL(18, 4)) AS nav, CAST(p.open AS DECIMAL(18, 4)) AS open_price,
       CAST(p.high AS DECIMAL(18, 4)) AS high_price, CAST(p.low AS DECIMAL(18, 4)) AS low_price,
       p.volume AS volume, p.source AS source, p.is_outlier AS is_outlier
FROM best
