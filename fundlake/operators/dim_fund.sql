-- Fund dimension: feed schemes (most recent attributes) numbered before quoted tickers.
WITH rows_ AS (
    SELECT trim(scheme_code, E' \t\n\x0B\f\r') AS scheme_code, date, 1 AS prio,
           trim(scheme_name, E' \t\n\x0B\f\r') AS scheme_name, trim(amc, E' \t\n\x0B\f\r') AS amc,
           trim(scheme_type, E' \t\n\x0B\f\r') AS scheme_type, isin_div_payout, isin_div_reinvestment
    FROM nav_feed_parse
    UNION ALL
    SELECT scheme_code, date, 2, scheme_name, amc, scheme_type, isin_div_payout, isin_div_reinvestment
    FROM nav_history_merge
), attrs AS (
    SELECT scheme_code,
           arg_max({'n': scheme_name, 'a': amc, 't': scheme_type, 'p': isin_div_payout, 'r': isin_div_reinvestment},
                   (date, prio, scheme_name, amc, scheme_type, isin_div_payout, isin_div_reinvestment)) AS x
    FROM rows_ GROUP BY scheme_code
), feed AS (
    SELECT scheme_code, x.n AS fund_name, x.a AS amc, x.t AS scheme_type,
           trim(x.p, E' \t\n\x0B\f\r') AS p, trim(x.r, E' \t\n\x0B\f\r') AS r
    FROM attrs
), cats AS (
    SELECT raw_category, sub_category FROM dim_category
), names AS (
    SELECT scheme_name, base_fund_name, plan_type, option_type FROM scheme_name_parse
), all_funds AS (
    SELECT f.scheme_code, f.fund_name, n.base_fund_name, n.plan_type, n.option_type,
           CASE WHEN f.amc <> '' THEN f.amc END AS amc_name, c.sub_category,
           CASE WHEN f.r IN ('-', 'nan', '') OR f.r IS NULL THEN NULL ELSE f.r END AS isin_growth,
           CASE WHEN f.p IN ('-', 'nan', '') OR f.p IS NULL THEN NULL ELSE f.p END AS isin_idcw,
           'amfi' AS source, false AS is_benchmark, 0 AS o
    FROM feed f LEFT JOIN names n ON f.fund_name = n.scheme_name LEFT JOIN cats c ON f.scheme_type = c.raw_category
    UNION ALL
    SELECT ticker, fund_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, source, source = 'yahoo_benchmark', 1
    FROM quote_tickers WHERE ticker NOT IN (SELECT scheme_code FROM feed)
)
SELECT CAST(row_number() OVER (ORDER BY o, scheme_code) AS BIGINT) AS fund_key, scheme_code, fund_name,
       base_fund_name, plan_type, option_type, amc_name, sub_category, isin_growth, isin_idcw, source, is_benchmark,
       true AS is_active, CAST(NULL AS DATE) AS inception_date
FROM all_funds
