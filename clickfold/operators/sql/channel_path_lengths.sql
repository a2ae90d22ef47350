WITH rows AS (SELECT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s, event_timestamp AS t,
    event_name IN ('purchase', 'ecommerce_purchase') AS b, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS p FROM web_events),
sessions AS (SELECT u, s, min(t) AS t, bool_or(b) AS b, min({'t': t, 'p': p}) FILTER (p IS NOT NULL) AS l FROM rows WHERE u IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
tagged AS (SELECT *, '&' || regexp_extract(l.p, '^[^?#]*\?([^#]*)', 1) AS q FROM sessions),
channels AS (SELECT u, s, t, b, CASE WHEN q LIKE '%&utm_source=%' THEN regexp_extract(q, '&utm_source=([^&]*)', 1) END AS a,
    CASE WHEN q LIKE '%&utm_medium=%' THEN regexp_extract(q, '&utm_medium=([^&]*)', 1) END AS m FROM tagged),
steps AS (SELECT *, row_number() OVER w > 1 AND (lag(a) OVER w IS DISTINCT FROM a OR lag(m) OVER w IS DISTINCT FROM m) AS c FROM channels WINDOW w AS (PARTITION BY u ORDER BY t, s)),
paths AS (SELECT u, b, sum(c::INT) OVER (PARTITION BY u ORDER BY t, s) AS n FROM steps)
SELECT n::BIGINT AS channel_changes, count(*) AS purchasing_sessions, count(DISTINCT u) AS clients, count(*) / sum(count(*)) OVER () AS share FROM paths WHERE b GROUP BY n
