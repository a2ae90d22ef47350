-- Sessions per row count, split by whether they purchased.
WITH s AS (SELECT count(*) AS event_count, bool_or(event_name = 'purchase') AS purchased FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT event_count, purchased, count(*) AS sessions FROM s GROUP BY 1, 2
