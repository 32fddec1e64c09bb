-- Equity schemes of the newest feed, or all its schemes when fewer than 30 are equity.
WITH snap AS (SELECT * FROM latest_feed_snapshot),
eq AS (SELECT * FROM snap WHERE contains(lower(scheme_type), 'equity')),
pool AS (
    SELECT * FROM eq WHERE (SELECT count(*) FROM eq) >= 30
    UNION ALL
    SELECT * FROM snap WHERE (SELECT count(*) FROM eq) < 30
)
SELECT scheme_code, scheme_name, nav, amc, scheme_type FROM pool WHERE scheme_code <> '' AND nav > 0
