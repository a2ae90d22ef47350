-- Seconds and rows from session start to the first purchase.
WITH e AS (SELECT * FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
f AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_ts,
             min(event_timestamp) FILTER (WHERE event_name IN ('purchase', 'ecommerce_purchase')) AS first_purchase_ts
      FROM e GROUP BY 1, 2)
SELECT f.user_pseudo_id, f.sid AS session_id, start_ts, first_purchase_ts, (first_purchase_ts - start_ts) / 1000000.0 AS seconds_to_purchase,
       (SELECT count(*) FROM e WHERE e.user_pseudo_id = f.user_pseudo_id AND e.sid = f.sid AND e.event_timestamp < f.first_purchase_ts) AS events_before_purchase
FROM f WHERE first_purchase_ts IS NOT NULL
