-- Ten item names with most cart lines never bought in the same session.
WITH carts AS (SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, u.item_id, u.item_name FROM (SELECT *, unnest(items) AS u FROM web_events WHERE event_name = 'add_to_cart')),
bought AS (SELECT DISTINCT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, u.item_id FROM (SELECT *, unnest(items) AS u FROM web_events WHERE event_name = 'purchase')),
abandoned AS (SELECT c.item_name, count(c.item_id) AS added_to_cart_no_purchase_count FROM carts c
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_pseudo_id = c.user_pseudo_id AND b.sid = c.sid AND b.item_id = c.item_id)
  GROUP BY 1)
SELECT item_name, added_to_cart_no_purchase_count FROM abandoned
ORDER BY added_to_cart_no_purchase_count DESC, item_name NULLS FIRST LIMIT 10
