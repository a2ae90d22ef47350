-- Funnel-event sequences of sessions ending in a purchase, trailing 90 days before 2026-11-20.
WITH b AS (SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, event_timestamp, event_name,
                  CASE event_name WHEN 'view_item' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'begin_checkout' THEN 3 WHEN 'purchase' THEN 4 END AS pos
           FROM web_events WHERE table_suffix BETWEEN '20260822' AND '20261120'
             AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')),
s AS (SELECT user_pseudo_id, string_agg(event_name, ' -> ' ORDER BY event_timestamp, pos) AS event_sequence
      FROM b WHERE sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT event_sequence, count(user_pseudo_id) AS unique_user_sessions, count(*) AS sequence_count
FROM s WHERE event_sequence LIKE '%purchase'
GROUP BY 1 ORDER BY sequence_count DESC, event_sequence NULLS FIRST LIMIT 100
