-- Sessions and purchasing sessions per exit page.
WITH e AS (SELECT *, (list_filter(event_params, lambda p: p.key = 'page_location')[1]).value.string_value AS page FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM web_events) e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
s AS (SELECT min(struct_pack(t := event_timestamp, v := page)) FILTER (WHERE page IS NOT NULL).v AS landing_page,
             max(struct_pack(t := event_timestamp, v := page)) FILTER (WHERE page IS NOT NULL).v AS exit_page,
             count(*) AS n, bool_or(event_name IN ('purchase', 'ecommerce_purchase')) AS bought
      FROM e GROUP BY user_pseudo_id, sid)
SELECT exit_page, count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchasing_sessions FROM s GROUP BY 1
