-- Daily rows, plus distinct intraday rows of days without a daily shard.
SELECT * FROM web_events
UNION ALL
SELECT DISTINCT * EXCLUDE (table_suffix), regexp_extract(table_suffix, '^intraday_([0-9]{8})$', 1) AS table_suffix
FROM web_events_intraday
WHERE regexp_extract(table_suffix, '^intraday_([0-9]{8})$', 1) NOT IN (SELECT DISTINCT table_suffix FROM web_events)
