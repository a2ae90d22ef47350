-- Rows and distinct clients per local (UTC-8) ISO weekday and hour.
WITH b AS (SELECT to_timestamp(event_timestamp / 1000000.0) AT TIME ZONE 'UTC' - INTERVAL 8 HOUR AS lt, user_pseudo_id FROM web_events)
SELECT CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM b GROUP BY 1, 2
