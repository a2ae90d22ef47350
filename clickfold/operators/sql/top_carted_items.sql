-- Ten item names with most lines on add_to_cart events.
SELECT u.item_name AS item_name, count(*) AS add_to_cart_count
FROM (SELECT *, unnest(items) AS u FROM web_events WHERE event_name = 'add_to_cart')
GROUP BY 1 ORDER BY add_to_cart_count DESC, item_name NULLS FIRST LIMIT 10
