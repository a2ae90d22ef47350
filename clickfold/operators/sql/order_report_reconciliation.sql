-- How each order enters the order value, conversion and sales reports.
WITH rows AS (SELECT *, ecommerce.transaction_id AS t, ecommerce.purchase_revenue_in_usd AS r, event_name = 'purchase' AS p,
    list_filter(event_params, lambda p: p.key = 'transaction_id' AND p.value.string_value IS NOT NULL) AS ids,
    list_sum(list_transform(list_filter(event_params, lambda p: p.key = 'value'), lambda p: coalesce(p.value.double_value, p.value.int_value))) AS v
    FROM web_events WHERE event_name IN ('purchase', 'ecommerce_purchase')),
named AS (SELECT *, coalesce(t, ids[1].value.string_value) AS o FROM rows)
SELECT o AS order_id, count(*) AS copies, CASE WHEN o IS NOT NULL THEN max(r) END AS revenue_usd,
    coalesce(sum(r) FILTER (p AND t IS NOT NULL), 0) AS order_value_usd, bool_or(p AND coalesce(len(ids), 0) > 0) AS in_conversions, coalesce(sum(v), 0) AS sales_value
FROM named GROUP BY o
