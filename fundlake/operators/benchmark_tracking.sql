-- How each fund's returns of its last year differ from the benchmark's of the same days.
WITH navs AS (
    SELECT scheme_code, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS date, CAST(nav AS DOUBLE) AS nav FROM fact_nav
), r AS (
    SELECT scheme_code, date, lag(date) OVER w AS prev_date, nav / lag(nav) OVER w - 1 AS r, max(date) OVER (PARTITION BY scheme_code) AS as_of
    FROM navs WINDOW w AS (PARTITION BY scheme_code ORDER BY date)
), pair AS (
    SELECT f.scheme_code, f.as_of, f.r AS r_fund, b.r AS r_bench
    FROM r f JOIN r b ON b.date = f.date AND b.scheme_code = '^NIDX50' AND b.prev_date IS NOT NULL
    WHERE f.scheme_code <> '^NIDX50' AND f.prev_date >= f.as_of - 365
), found AS (
    SELECT scheme_code, as_of, count(*) AS pairs, stddev_samp(r_fund - r_bench) AS sd, avg(r_fund - r_bench) AS mean,
           avg(r_fund) FILTER (WHERE r_bench > 0) / avg(r_bench) FILTER (WHERE r_bench > 0) * 100 AS up,
           avg(r_fund) FILTER (WHERE r_bench < 0) / avg(r_bench) FILTER (WHERE r_bench < 0) * 100 AS down
    FROM pair GROUP BY 1, 2
)
SELECT scheme_code, as_of, pairs, CASE WHEN pairs >= 50 THEN round(sd * sqrt(252) * 100, 4) END AS tracking_error,
       CASE WHEN pairs >= 50 AND round(sd * sqrt(252) * 100, 4) <> 0 THEN round(mean / sd * sqrt(252), 4) END AS information_ratio,
       CASE WHEN pairs >= 50 THEN round(up, 4) END AS up_capture, CASE WHEN pairs >= 50 THEN round(down, 4) END AS down_capture
FROM found
