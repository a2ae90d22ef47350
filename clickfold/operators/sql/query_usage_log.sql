-- Query jobs of the 30 days before 2026-11-30 12:00 UTC, newest first.
SELECT creation_time, job_id, round((total_bytes_processed / 1e9)::VARCHAR::DECIMAL(38,20), 4)::DOUBLE AS gbs_processed, query
FROM query_jobs WHERE job_type = 'QUERY' AND creation_time > TIMESTAMPTZ '2026-10-31 12:00:00+00'
ORDER BY creation_time DESC
