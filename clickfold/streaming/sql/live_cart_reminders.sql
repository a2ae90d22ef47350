-- Cart adds that the client followed with neither an add nor a purchase for an hour, and what the cart held.
WITH e AS (SELECT user_pseudo_id AS u, event_timestamp AS t, event_name = 'add_to_cart' AS a, items FROM web_events_intraday
    WHERE user_pseudo_id IS NOT NULL AND event_name IN ('add_to_cart', 'purchase', 'ecommerce_purchase')),
due AS (SELECT DISTINCT u, t FROM e WHERE a AND t + 3600000000 <= (SELECT max(event_timestamp) FROM web_events_intraday)
    AND NOT EXISTS (SELECT 1 FROM e n WHERE n.u = e.u AND n.t <= e.t + 3600000000 AND (n.t > e.t OR (n.t = e.t AND NOT n.a)))),
since AS (SELECT u, t, (SELECT max(b.t) FROM e b WHERE b.u = due.u AND b.t < due.t AND NOT b.a) AS p FROM due),
held AS (SELECT s.u, s.t, unnest(e.items).item_id AS i FROM since s JOIN e ON e.u = s.u AND e.a AND e.t <= s.t AND (s.p IS NULL OR e.t > s.p))
SELECT u AS user_pseudo_id, t AS last_added_ts, coalesce(list_sort(list(DISTINCT i) FILTER (i IS NOT NULL)), []) AS item_ids FROM since LEFT JOIN held USING (u, t) GROUP BY u, t
