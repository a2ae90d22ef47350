WITH lines AS (SELECT user_pseudo_id AS u, event_name = 'add_to_cart' AS added, event_timestamp AS t, unnest(items) AS l FROM web_events
    WHERE event_name IN ('add_to_cart', 'purchase', 'ecommerce_purchase') AND user_pseudo_id IS NOT NULL),
adds AS (SELECT u, l.item_id AS i, max(t) AS t FROM lines WHERE added AND l.item_id IS NOT NULL GROUP BY ALL)
SELECT a.u AS user_pseudo_id, a.i AS item_id, a.t AS last_added_ts, min(x.l.item_name) AS item_name, min(x.l.price) AS price
FROM adds a JOIN lines x ON x.u = a.u AND x.l.item_id = a.i AND x.t = a.t AND x.added
WHERE NOT EXISTS (SELECT 1 FROM lines b WHERE b.u = a.u AND b.l.item_id = a.i AND NOT b.added AND b.t >= a.t)
GROUP BY ALL
