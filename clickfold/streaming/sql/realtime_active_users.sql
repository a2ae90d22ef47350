-- Distinct rows, clients and first-visit clients per five-minute window of event time.
WITH d AS (SELECT DISTINCT * FROM web_events_intraday)
SELECT make_timestamp(event_timestamp - event_timestamp % 300000000) AS window_start, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users, count(DISTINCT CASE WHEN event_name = 'first_visit' THEN user_pseudo_id END) AS new_users
FROM d GROUP BY 1
