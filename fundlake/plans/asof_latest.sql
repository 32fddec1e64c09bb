-- Each fund's latest NAV on or before the last NAV-fact date.
SELECT scheme_code, max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS nav_date,
       CAST(arg_max(nav, date_key) AS DECIMAL(18, 4)) AS nav_price
FROM fact_nav GROUP BY scheme_code
