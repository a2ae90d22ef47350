-- Rows, distinct rows and resent transactions per event name.
WITH d AS (SELECT event_name, ecommerce.transaction_id AS t, count(*) AS c FROM web_events
           GROUP BY event_date, event_timestamp, event_name, event_params, user_pseudo_id, items, traffic_source, device, geo, ecommerce, platform, table_suffix),
n AS (SELECT event_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows FROM d GROUP BY 1),
x AS (SELECT event_name, count(*) AS resent FROM (SELECT event_name, t FROM d WHERE t IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT n.event_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows, CAST(coalesce(resent, 0) AS BIGINT) AS resent_transactions
FROM n LEFT JOIN x USING (event_name)
