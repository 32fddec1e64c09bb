-- Cleaned feed rows in the unified layout with per-scheme outlier flags.
WITH scored AS (
    SELECT *, avg(nav) OVER (PARTITION BY scheme_code) AS m, stddev_samp(nav) OVER (PARTITION BY scheme_code) AS s
    FROM nav_feed_parse
)
SELECT scheme_code AS ticker, scheme_name AS name, date, nav, CAST(NULL AS DOUBLE) AS open,
       CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS BIGINT) AS volume,
       'amfi' AS source, amc, scheme_type AS category,
       coalesce(abs((nav - m) / nullif(s, 0)) > 5, false) AS is_outlier
FROM scored
