-- Figures for every subset of the dashboard's filters and all values that occur.
WITH rows AS (SELECT event_date AS d, traffic_source.source AS s, traffic_source.medium AS m, device.category AS c, user_pseudo_id AS u, event_name AS n,
    CASE WHEN user_pseudo_id IS NOT NULL THEN list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value END AS i,
    CASE WHEN event_name IN ('purchase', 'ecommerce_purchase') THEN ecommerce.transaction_id END AS t, ecommerce.purchase_revenue_in_usd AS r FROM web_events),
worth AS (SELECT t, max(r) AS r FROM rows WHERE t IS NOT NULL GROUP BY t),
keyed AS (SELECT *, CASE WHEN i IS NOT NULL THEN u || '/' || i END AS k FROM rows),
traffic AS (SELECT GROUPING(d) AS a, GROUPING(s) AS b, GROUPING(m) AS e, GROUPING(c) AS f, d, s, m, c, count(DISTINCT u) AS users, count(DISTINCT k) AS sessions,
    count(DISTINCT k) FILTER (n = 'view_item') AS viewed, count(DISTINCT k) FILTER (n = 'add_to_cart') AS carted,
    count(DISTINCT k) FILTER (n = 'begin_checkout') AS checked_out, count(DISTINCT k) FILTER (n = 'purchase') AS purchased,
    count(DISTINCT t) AS transactions, list(DISTINCT t) FILTER (t IS NOT NULL) AS ids FROM keyed GROUP BY CUBE (d, s, m, c) HAVING count(*) > 0),
cells AS (SELECT row_number() OVER () AS cell, * FROM traffic),
sales AS (SELECT cell, sum(r) AS r FROM (SELECT cell, unnest(ids) AS t FROM cells) JOIN worth USING (t) GROUP BY cell)
SELECT concat_ws(',', CASE WHEN a = 0 THEN 'event_date' END, CASE WHEN b = 0 THEN 'source' END, CASE WHEN e = 0 THEN 'medium' END, CASE WHEN f = 0 THEN 'device_category' END) AS filters,
    d AS event_date, s AS source, m AS medium, c AS device_category, users, sessions, viewed, carted, checked_out, purchased, transactions, coalesce(r, 0)::DOUBLE AS revenue_usd
FROM cells LEFT JOIN sales USING (cell)
