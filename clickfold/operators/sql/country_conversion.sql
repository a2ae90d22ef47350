-- Visitors, purchasers and conversion per country.
SELECT geo.country AS country, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT CASE WHEN event_name IN ('purchase', 'ecommerce_purchase') THEN user_pseudo_id END) AS purchasers,
       count(DISTINCT CASE WHEN event_name IN ('purchase', 'ecommerce_purchase') THEN user_pseudo_id END)::DOUBLE / count(DISTINCT user_pseudo_id) AS conversion
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
