-- Twenty clients with most rows, their share of all rows and rows per session.
WITH t AS (SELECT count(*) AS total FROM web_events),
u AS (SELECT user_pseudo_id, count(*) AS events, count(DISTINCT sid) AS sessions
      FROM (SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT user_pseudo_id, events, sessions, events::DOUBLE / total AS share, events::DOUBLE / nullif(sessions, 0) AS events_per_session
FROM u, t ORDER BY events DESC, user_pseudo_id LIMIT 20
