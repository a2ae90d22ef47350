-- Carting sessions, those without purchase, and the rate per device.
WITH s AS (SELECT arg_min_null(device.category, struct_pack(t := event_timestamp, n := device.category IS NULL, v := device.category)) AS device_category,
                  bool_or(event_name = 'add_to_cart') AS cart, bool_or(event_name = 'purchase') AS bought
           FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT device_category, count(*) AS carting_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned_sessions,
       count(*) FILTER (WHERE NOT bought)::DOUBLE / count(*) AS abandonment_rate
FROM s WHERE cart GROUP BY 1
