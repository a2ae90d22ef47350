-- Every distinct intraday row once.
SELECT DISTINCT * FROM web_events_intraday
