-- Fund and benchmark daily returns on the dates both have.
SELECT f.scheme_code, f.date, f.r AS r_fund, b.r AS r_bench
FROM daily_returns f JOIN daily_returns b ON f.date = b.date AND b.scheme_code = '^NIDX50'
WHERE f.scheme_code <> '^NIDX50'
