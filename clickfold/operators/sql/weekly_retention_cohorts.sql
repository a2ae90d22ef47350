-- Weekly cohorts and their active clients in later weeks.
WITH w AS (SELECT DISTINCT user_pseudo_id, date_trunc('week', strptime(event_date, '%Y%m%d'))::DATE AS wk FROM web_events WHERE user_pseudo_id IS NOT NULL),
c AS (SELECT user_pseudo_id, min(wk) AS cohort_week FROM w GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS active_users FROM w JOIN c USING (user_pseudo_id) GROUP BY 1, 2)
SELECT a.cohort_week, weeks_since, active_users, cohort_size, active_users::DOUBLE / cohort_size AS retention FROM a JOIN sz USING (cohort_week)
