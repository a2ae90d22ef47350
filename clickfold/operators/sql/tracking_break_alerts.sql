WITH rows AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS d, event_name AS e FROM web_events),
grid AS (SELECT g.d::DATE AS d, e FROM (SELECT unnest(generate_series(min(d) + 28, max(d), INTERVAL 1 DAY)) AS d FROM rows) g, (SELECT DISTINCT e FROM rows)),
counts AS (SELECT d, e, count(*) AS n FROM rows GROUP BY ALL),
found AS (SELECT grid.d, grid.e, coalesce((SELECT n FROM counts c WHERE c.d = grid.d AND c.e = grid.e), 0) AS n,
    median(coalesce(c.n, 0)) AS m FROM grid CROSS JOIN (VALUES (7), (14), (21), (28)) b(k) LEFT JOIN counts c ON c.d = grid.d - k AND c.e = grid.e GROUP BY grid.d, grid.e)
SELECT strftime(d, '%Y%m%d') AS event_date, e AS event_name, n AS events, m::DOUBLE AS expected,
    CASE WHEN n < m / 2 THEN 'drop' WHEN n > 2 * m THEN 'surge' END AS alert FROM found
