-- One row per item line with its event context.
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS session_id, CAST(i - 1 AS INTEGER) AS item_position,
       items[i].item_id AS item_id, items[i].item_name AS item_name, items[i].item_category AS item_category, items[i].price AS price, items[i].quantity AS quantity
FROM (SELECT *, unnest(range(1, len(items) + 1)) AS i FROM web_events)
