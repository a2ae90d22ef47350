WITH lines AS (SELECT DISTINCT o, i FROM (SELECT ecommerce.transaction_id AS o, unnest(items).item_id AS i FROM web_events
    WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL) WHERE i IS NOT NULL),
named AS (SELECT i, n FROM (SELECT i, n, row_number() OVER (PARTITION BY i ORDER BY n IS NULL, count(*) DESC, n) AS r
    FROM (SELECT unnest(items).item_id AS i, unnest(items).item_name AS n FROM web_events) GROUP BY i, n) WHERE r = 1),
per AS (SELECT i, count(*) AS c FROM lines GROUP BY i),
pairs AS (SELECT a.i AS a, b.i AS b, count(*) AS c FROM lines a JOIN lines b ON a.o = b.o AND a.i < b.i GROUP BY ALL)
SELECT a AS item_a, b AS item_b, na.n AS name_a, nb.n AS name_b, pairs.c AS orders_both, pa.c AS orders_a, pb.c AS orders_b,
    pairs.c::DOUBLE * (SELECT count(DISTINCT o) FROM lines) / (pa.c::DOUBLE * pb.c) AS lift
FROM pairs JOIN per pa ON pa.i = a JOIN per pb ON pb.i = b JOIN named na ON na.i = a JOIN named nb ON nb.i = b
