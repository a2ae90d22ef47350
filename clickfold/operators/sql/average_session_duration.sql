-- Mean (last - first) seconds over (client, session id) groups, trailing 90 days before 2026-11-20.
WITH s AS (SELECT max(event_timestamp) - min(event_timestamp) AS d
           FROM (SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, event_timestamp FROM web_events WHERE table_suffix BETWEEN '20260822' AND '20261120')
           WHERE sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT sum(d)::DOUBLE / count(*) / 1000000.0 AS average_session_duration_seconds FROM s
