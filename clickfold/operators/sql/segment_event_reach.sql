-- Distinct session ids per segment and event name, joined on the session id alone.
WITH base AS (SELECT user_pseudo_id, CAST((list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS VARCHAR) AS session_id, event_name
              FROM web_events WHERE table_suffix BETWEEN '20260901' AND '20261129'),
b AS (SELECT * FROM base WHERE session_id IS NOT NULL),
labels AS (SELECT session_id, CASE WHEN max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) = 1 THEN 'Purchased'
                   WHEN max(CASE WHEN event_name IN ('view_item', 'add_to_cart', 'begin_checkout') THEN 1 ELSE 0 END) = 1 THEN 'Engaged_No_Purchase' END AS segment
           FROM b GROUP BY user_pseudo_id, session_id),
pairs AS (SELECT DISTINCT session_id, event_name FROM b)
SELECT l.segment, p.event_name, count(DISTINCT p.session_id) AS sessions_with_event
FROM labels l JOIN pairs p ON l.session_id = p.session_id
WHERE l.segment IS NOT NULL
GROUP BY ALL
ORDER BY segment, sessions_with_event DESC
