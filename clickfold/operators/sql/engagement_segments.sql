-- Distinct session ids and leads per device, source, medium and engagement segment.
SELECT device_category, source, medium,
       CASE WHEN purchased = 1 THEN 'Purchased'
            WHEN viewed_item = 1 OR added_to_cart = 1 OR began_checkout = 1 THEN 'Engaged_No_Purchase'
            ELSE 'Low_Engagement' END AS engagement_segment,
       count(DISTINCT session_id) AS sessions, CAST(sum(generated_lead) AS BIGINT) AS leads_generated
FROM (SELECT user_pseudo_id, CAST(sid AS VARCHAR) AS session_id, event_date,
       traffic_source.source AS source, traffic_source.medium AS medium, device.category AS device_category,
       CAST(max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS BIGINT) AS viewed_item,
       CAST(max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS added_to_cart,
       CAST(max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS BIGINT) AS began_checkout,
       CAST(max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchased,
       CAST(max(CASE WHEN event_name = 'generate_lead' THEN 1 ELSE 0 END) AS BIGINT) AS generated_lead
FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events WHERE table_suffix BETWEEN '20260901' AND '20261129')
WHERE sid IS NOT NULL
GROUP BY ALL) s
GROUP BY ALL
