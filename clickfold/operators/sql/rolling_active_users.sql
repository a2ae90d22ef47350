-- Daily, 7-day and 28-day active clients.
WITH a AS (SELECT DISTINCT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS d FROM web_events WHERE user_pseudo_id IS NOT NULL),
days AS (SELECT DISTINCT d FROM a)
SELECT strftime(days.d, '%Y%m%d') AS event_date,
       count(DISTINCT a.user_pseudo_id) FILTER (WHERE a.d = days.d) AS dau,
       count(DISTINCT a.user_pseudo_id) FILTER (WHERE a.d > days.d - 7) AS wau,
       count(DISTINCT a.user_pseudo_id) AS mau
FROM days JOIN a ON a.d <= days.d AND a.d > days.d - 28 GROUP BY 1
