-- Row counts of the three dashboard views for shards 20260901 to 20261129.
WITH s AS (
  SELECT user_pseudo_id, sid, event_date, traffic_source.source AS source, traffic_source.medium AS medium, device.category AS device_category,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN event_name IN ('view_item', 'add_to_cart', 'begin_checkout') THEN 1 ELSE 0 END) AS e
  FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid
        FROM web_events WHERE table_suffix BETWEEN '20260901' AND '20261129')
  WHERE sid IS NOT NULL
  GROUP BY ALL)
SELECT 'vw_sessions_summary' AS view_name, count(*) AS row_count FROM s
UNION ALL
SELECT 'vw_funnel_diagnostics', 4 * count(DISTINCT coalesce(device_category, '<null>')) FROM s
UNION ALL
SELECT 'vw_engagement_segments', count(*) FROM (
  SELECT DISTINCT device_category, source, medium,
         CASE WHEN p = 1 THEN 'Purchased' WHEN e = 1 THEN 'Engaged_No_Purchase' ELSE 'Low_Engagement' END
  FROM s)
