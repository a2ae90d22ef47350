-- One row per session.
WITH txn AS (SELECT ecommerce.transaction_id AS transaction_id, max(ecommerce.purchase_revenue_in_usd) AS rev
             FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1),
e AS (SELECT * FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
r AS (SELECT p.user_pseudo_id, p.sid, sum(txn.rev::DECIMAL(38,6)) AS rev
      FROM (SELECT DISTINCT user_pseudo_id, sid, ecommerce.transaction_id AS id FROM e WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL) p
      JOIN txn ON txn.transaction_id = p.id GROUP BY 1, 2),
s AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS event_count,
             count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
             CAST(max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS INTEGER) AS viewed_item,
             CAST(max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS added_to_cart,
             CAST(max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS INTEGER) AS began_checkout,
             CAST(max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS purchased
      FROM e GROUP BY 1, 2)
SELECT s.user_pseudo_id, s.sid AS session_id, start_ts, end_ts, (end_ts - start_ts) / 1000000.0 AS duration_seconds, event_count, page_views,
       viewed_item, added_to_cart, began_checkout, purchased, coalesce(r.rev, 0)::DOUBLE AS revenue_usd
FROM s LEFT JOIN r ON s.user_pseudo_id = r.user_pseudo_id AND s.sid = r.sid
