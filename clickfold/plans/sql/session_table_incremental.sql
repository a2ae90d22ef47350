WITH rows AS (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    CASE WHEN event_name IN ('purchase', 'ecommerce_purchase') THEN ecommerce.transaction_id END AS txn, table_suffix > '20261122' AS fresh FROM web_events),
txns AS (SELECT txn, max(ecommerce.purchase_revenue_in_usd) AS r, bool_or(fresh) AS fresh FROM rows WHERE txn IS NOT NULL GROUP BY txn),
owned AS (SELECT user_pseudo_id AS u, sid, sum(r::DECIMAL(38, 6)) AS r, bool_or(fresh) AS fresh
    FROM (SELECT DISTINCT user_pseudo_id, sid, txn FROM rows WHERE txn IS NOT NULL) JOIN txns USING (txn) GROUP BY ALL)
SELECT user_pseudo_id, rows.sid AS session_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
    (max(event_timestamp) - min(event_timestamp)) / 1e6 AS duration_seconds, count(*) AS event_count, count(*) FILTER (event_name = 'page_view') AS page_views,
    max((event_name = 'view_item')::INT) AS viewed_item, max((event_name = 'add_to_cart')::INT) AS added_to_cart,
    max((event_name = 'begin_checkout')::INT) AS began_checkout, max((event_name = 'purchase')::INT) AS purchased,
    coalesce(any_value(owned.r), 0)::DOUBLE AS revenue_usd, bool_or(rows.fresh) OR coalesce(bool_or(owned.fresh), false) AS rebuilt
FROM rows LEFT JOIN owned ON owned.u = user_pseudo_id AND owned.sid = rows.sid
WHERE user_pseudo_id IS NOT NULL AND rows.sid IS NOT NULL GROUP BY ALL
