-- One row per client.
WITH txn AS (SELECT ecommerce.transaction_id AS transaction_id, max(ecommerce.purchase_revenue_in_usd) AS rev
             FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1),
e AS (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events WHERE user_pseudo_id IS NOT NULL),
r AS (SELECT p.user_pseudo_id, sum(txn.rev::DECIMAL(38,6)) AS rev
      FROM (SELECT DISTINCT user_pseudo_id, ecommerce.transaction_id AS id FROM e WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL) p
      JOIN txn ON txn.transaction_id = p.id GROUP BY 1),
u AS (SELECT user_pseudo_id, min(event_timestamp) AS first_seen_ts, max(event_timestamp) AS last_seen_ts, count(*) AS events,
             count(DISTINCT sid) AS sessions, count(DISTINCT event_date) AS active_days,
             count(DISTINCT CASE WHEN event_name IN ('purchase', 'ecommerce_purchase') THEN ecommerce.transaction_id END) AS transactions
      FROM e GROUP BY 1)
SELECT u.*, coalesce(r.rev, 0)::DOUBLE AS revenue_usd FROM u LEFT JOIN r USING (user_pseudo_id)
