-- Parsed rows of the feed file(s) with the greatest feed date.
SELECT p.file_name, p.line_no, p.scheme_code, p.scheme_name, p.nav, p.date, p.amc, p.scheme_type
FROM nav_feed_parse p
WHERE p.file_name IN (SELECT DISTINCT file_name FROM feed_lines WHERE feed_date = (SELECT max(feed_date) FROM feed_lines))
