-- Category dimension: structure, asset class and sub-category of every raw category.
WITH raw AS (
    SELECT DISTINCT c AS raw_category, strpos(c, '(') AS opened FROM (
        SELECT trim(scheme_type, E' \t\n\x0B\f\r') AS c FROM nav_feed_parse
        UNION ALL SELECT scheme_type FROM nav_history_merge)
    WHERE c IS NOT NULL AND c <> ''
), inside AS (
    SELECT raw_category, opened > 1 AND right(raw_category, 1) = ')' AS bracketed, trim(left(raw_category, opened - 1)) AS before,
           string_split(substr(raw_category, opened + 1, length(raw_category) - opened - 1), ' - ') AS part
    FROM raw
)
SELECT CAST(row_number() OVER (ORDER BY raw_category) AS BIGINT) AS category_key, raw_category,
       CASE WHEN bracketed THEN before ELSE raw_category END AS structure_type,
       CASE WHEN NOT bracketed THEN 'Other Scheme'
            WHEN len(part) > 1 THEN trim(part[1])
            WHEN part[1] IN ('Gilt', 'Income', 'Money Market') THEN 'Debt Scheme'
            WHEN part[1] IN ('ELSS', 'Growth') THEN 'Equity Scheme'
            ELSE 'Other Scheme' END AS asset_class,
       CASE WHEN NOT bracketed THEN raw_category
            WHEN len(part) > 1 THEN trim(array_to_string(part[2:], ' - '))
            ELSE trim(part[1]) END AS sub_category
FROM inside
