-- Rows beyond the first per key in each landed table; null keys match each other.
SELECT 'quotes' AS label, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM price_quotes)) AS duplicate_count FROM price_quotes
UNION ALL
SELECT 'feed_history', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT scheme_code, date FROM feed_nav)) FROM feed_nav
UNION ALL
SELECT 'transactions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_txns)) FROM fund_txns
UNION ALL
SELECT 'feed', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT scheme_code, date FROM nav_feed_parse)) FROM nav_feed_parse
