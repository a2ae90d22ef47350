-- Four funnel steps per device with step conversion and drop-off.
WITH summary AS (SELECT user_pseudo_id, CAST(sid AS VARCHAR) AS session_id, event_date,
       traffic_source.source AS source, traffic_source.medium AS medium, device.category AS device_category,
       CAST(max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS BIGINT) AS viewed_item,
       CAST(max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS added_to_cart,
       CAST(max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS BIGINT) AS began_checkout,
       CAST(max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchased,
       CAST(max(CASE WHEN event_name = 'generate_lead' THEN 1 ELSE 0 END) AS BIGINT) AS generated_lead
FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events WHERE table_suffix BETWEEN '20260901' AND '20261129')
WHERE sid IS NOT NULL
GROUP BY ALL),
c AS (SELECT device_category, count(DISTINCT session_id) AS s, CAST(sum(viewed_item) AS BIGINT) AS v,
             CAST(sum(added_to_cart) AS BIGINT) AS c, CAST(sum(began_checkout) AS BIGINT) AS k, CAST(sum(purchased) AS BIGINT) AS p
      FROM summary GROUP BY device_category),
steps AS (
  SELECT device_category, 'view_item' AS step, s AS a, v AS d FROM c UNION ALL
  SELECT device_category, 'add_to_cart', v, c FROM c UNION ALL
  SELECT device_category, 'begin_checkout', c, k FROM c UNION ALL
  SELECT device_category, 'purchase', k, p FROM c)
SELECT device_category, step, a AS sessions_at_step, d AS sessions_completed_step,
       d::DOUBLE / nullif(a, 0) AS step_conversion_rate, 1 - d::DOUBLE / nullif(a, 0) AS step_dropoff_rate
FROM steps
