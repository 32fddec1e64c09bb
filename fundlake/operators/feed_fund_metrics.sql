-- The thirteen metrics per feed scheme as of its own last NAV date, against the quoted benchmark.
WITH feed_codes AS (
    SELECT scheme_code FROM nav_feed_parse UNION SELECT scheme_code FROM nav_history_merge
), series AS (
    SELECT n.scheme_code, make_date(n.date_key // 10000, (n.date_key // 100) % 100, n.date_key % 100) AS date,
           CAST(n.nav AS DOUBLE) AS nav
    FROM fact_nav n
    WHERE n.scheme_code IN (SELECT scheme_code FROM feed_codes)
       OR (n.scheme_code = '^NIDX50' AND n.scheme_code IN (SELECT ticker FROM quote_tickers
                                                          WHERE source IN ('yahoo_etf', 'yahoo_benchmark')))
), ret AS (
    SELECT *, lag(date) OVER w AS prev_date, nav / lag(nav) OVER w - 1 AS r, row_number() OVER w AS rn
    FROM series WINDOW w AS (PARTITION BY scheme_code ORDER BY date)
), dd AS (
    SELECT *, CASE WHEN rn >= 2 THEN nav / max(CASE WHEN rn >= 2 THEN nav END) OVER (
                   PARTITION BY scheme_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS dd
    FROM ret
), bench AS (
    SELECT date, r AS r_bench FROM ret WHERE scheme_code = '^NIDX50' AND r IS NOT NULL
), e AS (
    SELECT dd.*, bench.r_bench, max(dd.date) OVER (PARTITION BY dd.scheme_code) AS as_of,
           r - 0.065 / 252 AS x
    FROM dd LEFT JOIN bench USING (date)
), agg AS (
    SELECT scheme_code, as_of, count(*) AS n_rows, arg_max(nav, date) AS last_nav,
           coalesce(arg_max(nav, date) FILTER (WHERE date BETWEEN CAST(as_of - INTERVAL 1 YEAR AS DATE) - 30 AND CAST(as_of - INTERVAL 1 YEAR AS DATE)),
                    arg_min(nav, date) FILTER (WHERE date > CAST(as_of - INTERVAL 1 YEAR AS DATE) AND date <= CAST(as_of - INTERVAL 1 YEAR AS DATE) + 30)) AS s1,
           coalesce(arg_max(nav, date) FILTER (WHERE date BETWEEN CAST(as_of - INTERVAL 3 YEAR AS DATE) - 30 AND CAST(as_of - INTERVAL 3 YEAR AS DATE)),
                    arg_min(nav, date) FILTER (WHERE date > CAST(as_of - INTERVAL 3 YEAR AS DATE) AND date <= CAST(as_of - INTERVAL 3 YEAR AS DATE) + 30)) AS s3,
           coalesce(arg_max(nav, date) FILTER (WHERE date BETWEEN CAST(as_of - INTERVAL 5 YEAR AS DATE) - 30 AND CAST(as_of - INTERVAL 5 YEAR AS DATE)),
                    arg_min(nav, date) FILTER (WHERE date > CAST(as_of - INTERVAL 5 YEAR AS DATE) AND date <= CAST(as_of - INTERVAL 5 YEAR AS DATE) + 30)) AS s5,
           count(r) FILTER (WHERE prev_date >= as_of - 365) AS n_win,
           stddev_samp(r) FILTER (WHERE prev_date >= as_of - 365) AS sd_r,
           avg(x) FILTER (WHERE prev_date >= as_of - 365) AS mean_x,
           stddev_samp(x) FILTER (WHERE prev_date >= as_of - 365) AS sd_x,
           avg(x * x) FILTER (WHERE prev_date >= as_of - 365 AND x < 0) AS down_x2,
           min(dd) AS min_dd,
           regr_slope(r, r_bench) AS slope, regr_count(r, r_bench) AS n_pairs
    FROM e GROUP BY scheme_code, as_of
), m AS (
    SELECT scheme_code, as_of,
           CASE WHEN n_rows >= 200 AND s1 > 0 THEN round((last_nav / s1 - 1) * 100, 4) END AS return_1y,
           CASE WHEN n_rows >= 550 AND s3 > 0 THEN round((last_nav / s3 - 1) * 100, 4) END AS return_3y,
           CASE WHEN n_rows >= 1000 AND s5 > 0 THEN round((last_nav / s5 - 1) * 100, 4) END AS return_5y,
           CASE WHEN n_rows >= 200 AND s1 > 0 THEN round((pow(last_nav / s1, 1.0 / 1) - 1) * 100, 4) END AS cagr_1y,
           CASE WHEN n_rows >= 550 AND s3 > 0 THEN round((pow(last_nav / s3, 1.0 / 3) - 1) * 100, 4) END AS cagr_3y,
           CASE WHEN n_rows >= 1000 AND s5 > 0 THEN round((pow(last_nav / s5, 1.0 / 5) - 1) * 100, 4) END AS cagr_5y,
           CASE WHEN n_win >= 50 THEN round(sd_r * sqrt(252) * 100, 4) END AS std_dev_1y,
           CASE WHEN n_rows >= 2 THEN round(min_dd * 100, 4) END AS max_drawdown,
           CASE WHEN n_win >= 50 AND sd_x <> 0 THEN round(mean_x / sd_x * sqrt(252), 4) END AS sharpe_ratio,
           CASE WHEN n_win >= 50 AND down_x2 IS NOT NULL AND down_x2 > 0
                THEN round(mean_x * 252 / (sqrt(down_x2) * sqrt(252)), 4) END AS sortino_ratio,
           CASE WHEN n_pairs >= 100 AND NOT isnan(slope) THEN round(slope, 4) END AS beta
    FROM agg
), b AS (
    SELECT cagr_1y AS b1, cagr_3y AS b3, cagr_5y AS b5 FROM m WHERE scheme_code = '^NIDX50'
)
SELECT scheme_code, as_of, return_1y, return_3y, return_5y, cagr_1y, cagr_3y, cagr_5y, std_dev_1y, max_drawdown,
       sharpe_ratio, sortino_ratio,
       CASE WHEN beta <> 0 THEN round((cagr_1y - 6.5) / beta, 4) END AS treynor_ratio,
       CASE WHEN beta IS NOT NULL THEN round(CASE
            WHEN cagr_5y IS NOT NULL AND (SELECT b5 FROM b) IS NOT NULL THEN cagr_5y - (6.5 + beta * ((SELECT b5 FROM b) - 6.5))
            WHEN cagr_3y IS NOT NULL AND (SELECT b3 FROM b) IS NOT NULL THEN cagr_3y - (6.5 + beta * ((SELECT b3 FROM b) - 6.5))
            WHEN cagr_1y IS NOT NULL AND (SELECT b1 FROM b) IS NOT NULL THEN cagr_1y - (6.5 + beta * ((SELECT b1 FROM b) - 6.5))
            END, 4) END AS alpha,
       beta
FROM m
WHERE scheme_code IN (SELECT scheme_code FROM feed_codes)
