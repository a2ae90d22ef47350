-- Visitors, transaction ids on purchases, and orders per hundred visitors.
SELECT count(DISTINCT user_pseudo_id) AS total_visitors,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN (list_filter(event_params, lambda p: p.key = 'transaction_id')[1]).value.string_value END) AS total_purchases,
       100.0 * count(DISTINCT CASE WHEN event_name = 'purchase' THEN (list_filter(event_params, lambda p: p.key = 'transaction_id')[1]).value.string_value END) / nullif(count(DISTINCT user_pseudo_id), 0) AS conversion_rate_percentage
FROM web_events
