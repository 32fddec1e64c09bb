-- Average 1, 3 and 5-year CAGR across funds.
SELECT avg(cagr_1y) AS avg_cagr_1y, avg(cagr_3y) AS avg_cagr_3y, avg(cagr_5y) AS avg_cagr_5y FROM fund_metrics
