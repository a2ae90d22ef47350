-- Consecutive event-name pairs within sessions, with start and end markers.
WITH e AS (SELECT user_pseudo_id, sid, event_name,
                  row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, event_name) AS i
           FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
m AS (SELECT user_pseudo_id, sid, max(i) AS last FROM e GROUP BY 1, 2),
p AS (SELECT a.user_pseudo_id, a.sid, a.event_name AS from_event, b.event_name AS to_event FROM e a JOIN e b
        ON a.user_pseudo_id = b.user_pseudo_id AND a.sid = b.sid AND b.i = a.i + 1
      UNION ALL SELECT user_pseudo_id, sid, '(start)', event_name FROM e WHERE i = 1
      UNION ALL SELECT e.user_pseudo_id, e.sid, event_name, '(end)' FROM e JOIN m ON e.user_pseudo_id = m.user_pseudo_id AND e.sid = m.sid AND e.i = m.last)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT user_pseudo_id || '|' || sid) AS sessions FROM p GROUP BY 1, 2
