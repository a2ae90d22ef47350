-- Summed revenue over distinct transactions of purchase rows.
SELECT sum(ecommerce.purchase_revenue_in_usd::DECIMAL(38,6))::DOUBLE / nullif(count(DISTINCT ecommerce.transaction_id), 0) AS average_order_value
FROM web_events WHERE event_name = 'purchase' AND ecommerce.purchase_revenue_in_usd IS NOT NULL AND ecommerce.transaction_id IS NOT NULL
