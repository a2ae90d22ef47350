-- Purchase rate of sessions with and without site search.
WITH s AS (SELECT bool_or(event_name = 'view_search_results') AS searched, bool_or(event_name = 'purchase') AS bought
           FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid),
k AS (SELECT * FROM (VALUES (true), (false)) v(searched))
SELECT k.searched, count(s.searched) AS sessions, count(*) FILTER (WHERE s.bought) AS purchasing_sessions,
       (count(*) FILTER (WHERE s.bought))::DOUBLE / nullif(count(s.searched), 0) AS purchase_rate
FROM k LEFT JOIN s ON s.searched = k.searched GROUP BY 1
