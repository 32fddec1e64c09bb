-- Each investor's latest units per fund at the last NAV date and their value at the latest NAV.
WITH navd AS (
    SELECT scheme_code, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS date, nav FROM fact_nav
), as_of_day AS (
    SELECT max(date) AS d FROM navd
), held AS (
    SELECT investor_id, scheme_code, max(month_start) AS month_start,
           arg_max(current_units_held, month_start) AS units
    FROM fact_sip WHERE month_start <= (SELECT d FROM as_of_day) GROUP BY 1, 2
), price AS (
    SELECT scheme_code, CAST(arg_max(nav, date) AS DECIMAL(18, 4)) AS nav_price
    FROM navd WHERE date <= (SELECT d FROM as_of_day) GROUP BY 1
)
SELECT h.investor_id, h.scheme_code, h.month_start, CAST(h.units AS DECIMAL(18, 4)) AS units, p.nav_price,
       CAST(h.units * p.nav_price AS DECIMAL(38, 8)) AS value
FROM held h LEFT JOIN price p USING (scheme_code)
