-- Transactions and revenue per date and device of each transaction's earliest row.
WITH t AS (SELECT ecommerce.transaction_id AS id,
                  arg_min_null(struct_pack(d := event_date, c := device.category), struct_pack(t := event_timestamp, d := event_date, c := device.category)) AS f,
                  max(ecommerce.purchase_revenue_in_usd) AS rev
           FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1)
SELECT f.d AS event_date, f.c AS device_category, count(*) AS transactions, coalesce(sum(rev::DECIMAL(38,6)), 0)::DOUBLE AS revenue_usd
FROM t GROUP BY 1, 2
