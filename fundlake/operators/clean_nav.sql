-- Cleaned quotes and cleaned feed rows together in the unified NAV layout.
SELECT * FROM clean_quotes
UNION ALL
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS fetch_timestamp FROM clean_feed_nav
