-- Fund-house dimension, keys numbered in name order on a first load.
WITH names AS (
    SELECT DISTINCT amc AS amc_name FROM (
        SELECT trim(amc, E' \t\n\x0B\f\r') AS amc FROM nav_feed_parse
        UNION ALL SELECT amc FROM nav_history_merge)
    WHERE amc IS NOT NULL AND amc <> ''
)
SELECT CAST(row_number() OVER (ORDER BY amc_name) AS BIGINT) AS amc_key, amc_name,
       trim(regexp_replace(amc_name, '(?is)mutual fund.*$', ''), E' \t\n\x0B\f\r') AS amc_short_name
FROM names
