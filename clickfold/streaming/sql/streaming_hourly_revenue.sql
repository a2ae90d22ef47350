-- Transactions and revenue per UTC hour of each transaction's earliest row.
WITH d AS (SELECT DISTINCT * FROM web_events_intraday),
t AS (SELECT ecommerce.transaction_id AS id, min(event_timestamp) AS t, max(ecommerce.purchase_revenue_in_usd) AS r
      FROM d WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1)
SELECT make_timestamp(t - t % 3600000000) AS hour_start, count(*) AS transactions, coalesce(sum(r::DECIMAL(38,6)), 0)::DOUBLE AS revenue_usd
FROM t GROUP BY 1
