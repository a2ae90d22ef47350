-- Daily traffic, purchase events and first-seen transactions with their revenue.
WITH e AS (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events),
d AS (SELECT event_date, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
             count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN user_pseudo_id || '|' || sid END) AS sessions,
             count(*) FILTER (WHERE event_name IN ('purchase', 'ecommerce_purchase')) AS purchase_events
      FROM e GROUP BY 1),
t AS (SELECT ecommerce.transaction_id AS id, min(event_date) AS first_date, max(ecommerce.purchase_revenue_in_usd) AS rev
      FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1),
s AS (SELECT first_date, count(*) AS n, sum(rev::DECIMAL(38,6)) AS rev FROM t GROUP BY 1)
SELECT d.event_date, events, users, sessions, purchase_events, CAST(coalesce(n, 0) AS BIGINT) AS transactions, coalesce(rev, 0)::DOUBLE AS revenue_usd
FROM d LEFT JOIN s ON d.event_date = s.first_date ORDER BY d.event_date
