-- Ten item names with most lines on view_item events.
SELECT u.item_name AS item_name, count(*) AS view_count
FROM (SELECT *, unnest(items) AS u FROM web_events WHERE event_name = 'view_item')
GROUP BY 1 ORDER BY view_count DESC, item_name NULLS FIRST LIMIT 10
