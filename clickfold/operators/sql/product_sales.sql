WITH named AS (SELECT i, n FROM (SELECT i, n, row_number() OVER (PARTITION BY i ORDER BY n IS NULL, count(*) DESC, n) AS r
    FROM (SELECT unnest(items).item_id AS i, unnest(items).item_name AS n FROM web_events) GROUP BY i, n) WHERE r = 1),
sales AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase'))),
firsts AS (SELECT ecommerce.transaction_id AS o, min(event_timestamp) AS t FROM sales GROUP BY 1),
lines AS (SELECT ecommerce.transaction_id AS o, id, unnest(items) AS l FROM sales s
    WHERE ecommerce.transaction_id IS NULL OR event_timestamp = (SELECT t FROM firsts WHERE o = s.ecommerce.transaction_id)),
sold AS (SELECT l.item_id AS i, count(DISTINCT o) + count(DISTINCT CASE WHEN o IS NULL THEN id END) AS orders,
    sum(coalesce(l.quantity, 1)) AS units, sum(CAST(l.price * coalesce(l.quantity, 1) AS DECIMAL(38, 6))) AS v FROM lines GROUP BY 1)
SELECT named.i AS item_id, named.n AS item_name, coalesce(orders, 0) AS orders, coalesce(units, 0)::BIGINT AS units, coalesce(v, 0)::DOUBLE AS sales_value
FROM named LEFT JOIN sold ON named.i IS NOT DISTINCT FROM sold.i
