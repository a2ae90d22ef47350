-- Percent of sessions with exactly one row.
WITH s AS (SELECT count(*) AS n FROM (SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events)
           WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT 100.0 * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0) AS bounce_rate FROM s
