-- Four-step waterfall per device over (session id, device) groups.
WITH b AS (SELECT (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, device.category AS device_category, event_name FROM web_events
           WHERE table_suffix BETWEEN '20260901' AND '20261129'),
g AS (SELECT device_category,
             max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS v,
             max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
             max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS k,
             max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p
      FROM b WHERE sid IS NOT NULL GROUP BY sid, device_category),
t AS (SELECT device_category, CAST(sum(v) AS BIGINT) v, CAST(sum(c) AS BIGINT) c, CAST(sum(k) AS BIGINT) k, CAST(sum(p) AS BIGINT) p FROM g GROUP BY 1),
steps AS (
  SELECT device_category, '1_View_Item' AS step, v AS a, v AS d, v FROM t UNION ALL
  SELECT device_category, '2_Add_to_Cart', v, c, v FROM t UNION ALL
  SELECT device_category, '3_Begin_Checkout', c, k, v FROM t UNION ALL
  SELECT device_category, '4_Purchase', k, p, v FROM t)
SELECT device_category, step, a AS sessions_at_step, d AS sessions_completed_step,
       d::DOUBLE / nullif(a, 0) AS step_conversion_rate, 1 - d::DOUBLE / nullif(a, 0) AS step_dropoff_rate,
       d::DOUBLE / nullif(v, 0) AS cumulative_conversion_rate
FROM steps WHERE a > 0
ORDER BY device_category NULLS FIRST, step
