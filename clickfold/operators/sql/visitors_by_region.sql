-- Ten United States regions with most distinct clients.
SELECT geo.region AS state, count(DISTINCT user_pseudo_id) AS total_visitors
FROM web_events WHERE geo.country = 'United States'
GROUP BY 1 ORDER BY total_visitors DESC, state NULLS FIRST LIMIT 10
