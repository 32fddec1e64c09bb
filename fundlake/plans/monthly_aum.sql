-- AUM per fund at every month end from the first SIP month to the last NAV month.
WITH navd AS (
    SELECT scheme_code, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS date, nav FROM fact_nav
), months AS (
    SELECT CAST(last_day(unnest(generate_series(
        (SELECT min(month_start) FROM fact_sip),
        CAST(date_trunc('month', (SELECT max(date) FROM navd)) AS DATE), INTERVAL 1 MONTH))) AS DATE) AS as_of
), held AS (
    SELECT m.as_of, s.investor_id, s.scheme_code, arg_max(s.current_units_held, s.month_start) AS units
    FROM months m JOIN fact_sip s ON s.month_start <= m.as_of GROUP BY 1, 2, 3
), units AS (
    SELECT as_of, scheme_code, CAST(sum(units) AS DECIMAL(38, 4)) AS total_units FROM held GROUP BY 1, 2
), price AS (
    SELECT m.as_of, n.scheme_code, CAST(arg_max(n.nav, n.date) AS DECIMAL(18, 4)) AS nav_price
    FROM months m JOIN navd n ON n.date <= m.as_of GROUP BY 1, 2
)
SELECT u.as_of, u.scheme_code, u.total_units, p.nav_price, CAST(u.total_units * p.nav_price AS DECIMAL(38, 4)) AS aum_inr
FROM units u JOIN price p USING (as_of, scheme_code)
WHERE u.total_units > 0
