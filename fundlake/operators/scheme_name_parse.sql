-- Base fund name, plan and option of every distinct trimmed scheme name in the feeds.
WITH names AS (
    SELECT DISTINCT scheme_name FROM (
        SELECT trim(scheme_name, E' \t\n\x0B\f\r') AS scheme_name FROM nav_feed_parse
        UNION ALL SELECT scheme_name FROM nav_history_merge)
    WHERE scheme_name IS NOT NULL AND scheme_name <> ''
), parts AS (
    SELECT scheme_name, string_split(replace(scheme_name, '–', '-'), '-') AS part FROM names
), cut AS (
    SELECT scheme_name, part, list_position(list_transform(part[2:], lambda x: upper(regexp_extract(x, '^\s*(\w+)', 1)) IN
        ('DIRECT', 'REGULAR', 'RETAIL', 'INSTITUTIONAL', 'GROWTH', 'IDCW', 'DIVIDEND', 'BONUS')), true) AS kept
    FROM parts
)
SELECT scheme_name,
       trim(CASE WHEN kept > 0 THEN left(scheme_name, length(array_to_string(part[1:kept], '-'))) ELSE scheme_name END,
            E' \t\n\x0B\f\r-–') AS base_fund_name,
       CASE WHEN contains(upper(scheme_name), 'DIRECT') THEN 'Direct'
            WHEN contains(upper(scheme_name), 'REGULAR') THEN 'Regular'
            WHEN contains(upper(scheme_name), 'RETAIL') THEN 'Retail'
            WHEN contains(upper(scheme_name), 'INSTITUTIONAL') THEN 'Institutional' END AS plan_type,
       CASE WHEN contains(upper(scheme_name), 'GROWTH') THEN 'Growth'
            WHEN contains(upper(scheme_name), 'IDCW') THEN 'IDCW'
            WHEN contains(upper(scheme_name), 'DIVIDEND') THEN 'IDCW'
            WHEN contains(upper(scheme_name), 'BONUS') THEN 'Bonus' END AS option_type
FROM cut
