-- Average one-year CAGR minus the benchmark's one-year CAGR.
WITH b AS (
    SELECT CASE WHEN count(DISTINCT cagr_1y) = 1 THEN min(cagr_1y) END AS c
    FROM fund_metrics WHERE scheme_code = '^NIDX50'
)
SELECT (SELECT avg(cagr_1y) FROM fund_metrics) AS avg_cagr_1y, (SELECT c FROM b) AS benchmark_cagr_1y,
       (SELECT avg(cagr_1y) FROM fund_metrics) - (SELECT c FROM b) AS excess
