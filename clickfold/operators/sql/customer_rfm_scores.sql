-- Buying clients scored by latest order, number of orders and revenue.
WITH bought AS (SELECT ecommerce.transaction_id AS o, event_timestamp AS t, user_pseudo_id AS u, ecommerce.purchase_revenue_in_usd AS r FROM web_events
    WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL),
firsts AS (SELECT o, min(t) AS t, coalesce(max(r), 0) AS r FROM bought GROUP BY o),
orders AS (SELECT f.o, f.t, f.r, min(b.u) AS u FROM firsts f JOIN bought b ON b.o = f.o AND b.t = f.t GROUP BY ALL),
clients AS (SELECT u, max(t) AS t, count(*) AS n, round(sum(r::DECIMAL(38, 6)), 2)::DOUBLE AS r FROM orders WHERE u IS NOT NULL GROUP BY u)
SELECT u AS user_pseudo_id, t AS last_order_ts, n AS orders, r AS revenue_usd, 1 + 5 * (rank() OVER (ORDER BY t) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS frequency_score, 1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS value_score FROM clients
