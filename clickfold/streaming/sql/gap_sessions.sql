-- Sessions per client split by more than thirty minutes without events.
WITH d AS (SELECT DISTINCT * FROM web_events_intraday WHERE user_pseudo_id IS NOT NULL),
o AS (SELECT user_pseudo_id, event_timestamp, event_name,
             CASE WHEN lag(event_timestamp) OVER w IS NULL OR event_timestamp - lag(event_timestamp) OVER w > 1800000000 THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, new DESC ROWS UNBOUNDED PRECEDING) AS k FROM o)
SELECT user_pseudo_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       bool_or(event_name = 'purchase') AS purchased
FROM s GROUP BY user_pseudo_id, k
