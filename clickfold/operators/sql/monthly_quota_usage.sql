-- Query-job bytes of November 2026 (UTC) in GB and as percent of a 10^12-byte quota.
SELECT round((sum(total_bytes_processed)::DECIMAL(38,0) / 1e9)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS total_gb_used_this_month,
       round((sum(total_bytes_processed)::DECIMAL(38,0) * 100 / 1e12)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percentage_of_limit
FROM query_jobs WHERE job_type = 'QUERY'
  AND creation_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
