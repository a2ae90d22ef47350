-- Sessions and purchase rate of new, returning and unknown sessions per device.
WITH s AS (SELECT arg_min_null(device.category, struct_pack(t := event_timestamp, n := device.category IS NULL, v := device.category)) AS device_category,
                  min((list_filter(event_params, lambda p: p.key = 'ga_session_number')[1]).value.int_value) AS num, bool_or(event_name = 'purchase') AS bought
           FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid)
SELECT device_category, CASE WHEN num = 1 THEN 'new' WHEN num > 1 THEN 'returning' ELSE 'unknown' END AS visitor_type,
       count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchasing_sessions, count(*) FILTER (WHERE bought)::DOUBLE / count(*) AS purchase_rate
FROM s GROUP BY 1, 2
