-- Parsed feed rows: every valid data line with the category and fund house declared above it.
WITH stripped AS (
    SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM feed_lines
), kinds AS (
    SELECT *,
           CASE WHEN t <> '' AND NOT starts_with(t, 'Scheme Code')
                 AND (contains(t, 'Schemes(') OR starts_with(t, 'Open Ended') OR starts_with(t, 'Close Ended'))
                THEN t END AS cat_decl
    FROM stripped
), kinds2 AS (
    SELECT *,
           CASE WHEN t <> '' AND NOT starts_with(t, 'Scheme Code') AND cat_decl IS NULL AND NOT contains(t, ';')
                THEN t END AS house_decl,
           (t <> '' AND NOT starts_with(t, 'Scheme Code') AND cat_decl IS NULL AND contains(t, ';')) AS is_data
    FROM kinds
), filled AS (
    SELECT *,
           coalesce(last_value(cat_decl IGNORE NULLS) OVER w, '') AS scheme_type,
           coalesce(last_value(house_decl IGNORE NULLS) OVER w, '') AS amc
    FROM kinds2
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), data AS (
    SELECT file_name, line_no, list_transform(string_split(t, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p,
           amc, scheme_type
    FROM filled WHERE is_data
), typed AS (
    SELECT file_name, CAST(line_no AS BIGINT) AS line_no, p[1] AS scheme_code, p[2] AS isin_div_payout,
           p[3] AS isin_div_reinvestment, p[4] AS scheme_name,
           TRY_CAST(p[5] AS DOUBLE) AS nav,
           CAST(try_strptime(p[6], '%d-%b-%Y') AS DATE) AS date, amc, scheme_type
    FROM data WHERE len(p) >= 6
)
SELECT * FROM typed WHERE nav IS NOT NULL AND date IS NOT NULL
