-- Newest partition of the parsed-feed snapshot store: the parsed rows of the newest feed date.
SELECT * FROM nav_feed_parse
WHERE file_name IN (SELECT DISTINCT file_name FROM feed_lines WHERE feed_date = (SELECT max(feed_date) FROM feed_lines))
