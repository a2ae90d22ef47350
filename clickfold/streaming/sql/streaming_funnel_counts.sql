-- Sessions reaching each funnel event per intraday day and device.
WITH d AS (SELECT DISTINCT * FROM web_events_intraday),
e AS (SELECT regexp_extract(table_suffix, '^intraday_([0-9]{8})$', 1) AS day, device.category AS device_category, event_name,
             user_pseudo_id || '|' || (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS s
      FROM d)
SELECT day, device_category, count(DISTINCT s) AS sessions,
       count(DISTINCT CASE WHEN event_name = 'view_item' THEN s END) AS viewed,
       count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN s END) AS carted,
       count(DISTINCT CASE WHEN event_name = 'begin_checkout' THEN s END) AS checked_out,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN s END) AS purchased
FROM e WHERE s IS NOT NULL GROUP BY 1, 2
