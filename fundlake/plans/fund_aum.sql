-- Assets under management per fund at the last NAV date: latest holdings times the latest NAV.
WITH navd AS (
    SELECT scheme_code, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS date, nav FROM fact_nav
), as_of_day AS (
    SELECT max(date) AS d FROM navd
), held AS (
    SELECT investor_id, scheme_code, arg_max(current_units_held, month_start) AS units
    FROM fact_sip WHERE month_start <= (SELECT d FROM as_of_day) GROUP BY 1, 2
), units AS (
    SELECT scheme_code, CAST(sum(units) AS DECIMAL(38, 4)) AS total_units FROM held GROUP BY 1
), price AS (
    SELECT scheme_code, CAST(arg_max(nav, date) AS DECIMAL(18, 4)) AS nav_price
    FROM navd WHERE date <= (SELECT d FROM as_of_day) GROUP BY 1
), feed_names AS (
    SELECT scheme_code, arg_max(name, (date, prio, name)) AS fund_name, arg_max(amc, (date, prio, name)) AS amc FROM (
        SELECT scheme_code, date, 1 AS prio, scheme_name AS name, amc FROM nav_feed_parse
        UNION ALL SELECT scheme_code, date, 2, scheme_name, amc FROM nav_history_merge) GROUP BY 1
), names AS (
    SELECT scheme_code, fund_name, CASE WHEN amc <> '' THEN amc END AS amc_name FROM feed_names
    UNION ALL
    SELECT ticker, fund_name, NULL FROM quote_tickers WHERE ticker NOT IN (SELECT scheme_code FROM feed_names)
)
SELECT u.scheme_code, n.fund_name, n.amc_name, u.total_units, p.nav_price,
       CAST(u.total_units * p.nav_price AS DECIMAL(38, 4)) AS aum_inr
FROM units u JOIN price p USING (scheme_code) LEFT JOIN names n USING (scheme_code)
WHERE u.total_units > 0
