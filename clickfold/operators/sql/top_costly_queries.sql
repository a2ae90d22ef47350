-- Twenty November 2026 query jobs with most bytes billed.
SELECT job_id, creation_time, lower(user_email) AS "user", total_bytes_billed, total_bytes_billed / 1e9 AS gb_billed, query
FROM query_jobs WHERE job_type = 'QUERY' AND total_bytes_billed IS NOT NULL
  AND creation_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
ORDER BY total_bytes_billed DESC, job_id LIMIT 20
