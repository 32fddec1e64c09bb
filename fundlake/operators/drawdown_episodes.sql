-- Runs of NAVs below the highest one before them, found by looking back from every row to the last row at a peak.
WITH navs AS (
    SELECT scheme_code, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS date, CAST(nav AS DECIMAL(18, 4)) AS nav
    FROM fact_nav QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY date_key) > 1
), peaks AS (
    SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY date) AS peak FROM navs
), tops AS (
    SELECT scheme_code, date AS top, nav AS top_nav, lead(date) OVER (PARTITION BY scheme_code ORDER BY date) AS next_top FROM peaks WHERE nav = peak
)
SELECT t.scheme_code, top AS peak_date, top_nav AS peak_nav, arg_min(l.date, (l.nav, l.date)) AS trough_date, min(l.nav) AS trough_nav,
       next_top AS recovery_date, (CAST(min(l.nav) AS DOUBLE) / CAST(top_nav AS DOUBLE) - 1) * 100 AS depth_pct,
       arg_min(l.date, (l.nav, l.date)) - top AS days_to_trough, next_top - arg_min(l.date, (l.nav, l.date)) AS days_to_recover
FROM tops t JOIN peaks l ON l.scheme_code = t.scheme_code AND l.date > top AND (next_top IS NULL OR l.date < next_top)
GROUP BY t.scheme_code, top, top_nav, next_top
