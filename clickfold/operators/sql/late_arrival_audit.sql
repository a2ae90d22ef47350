-- Rows and clients per shard and days of lateness.
SELECT table_suffix, CAST(strptime(table_suffix, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT user_pseudo_id) AS users
FROM web_events GROUP BY 1, 2
