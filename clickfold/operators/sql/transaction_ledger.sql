-- One row per transaction id.
SELECT ecommerce.transaction_id AS transaction_id, min(event_timestamp) AS purchase_ts,
       arg_min_null(user_pseudo_id, struct_pack(t := event_timestamp, n := user_pseudo_id IS NULL, u := user_pseudo_id)) AS user_pseudo_id,
       max(ecommerce.purchase_revenue_in_usd) AS revenue_usd, count(*) AS copies,
       arg_min_null(event_date, struct_pack(t := event_timestamp, d := event_date)) AS event_date
FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase') AND ecommerce.transaction_id IS NOT NULL GROUP BY 1
