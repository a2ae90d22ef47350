-- Jobs, bytes, cache hits and failures per lower-cased user and UTC day.
SELECT lower(user_email) AS "user", CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS jobs,
       count(*) FILTER (WHERE job_type = 'QUERY') AS query_jobs,
       CAST(coalesce(sum(total_bytes_processed), 0) AS BIGINT) AS bytes_processed,
       CAST(coalesce(sum(total_bytes_billed), 0) AS BIGINT) AS bytes_billed,
       count(*) FILTER (WHERE cache_hit) AS cache_hits, count(error_reason) AS failed
FROM query_jobs GROUP BY 1, 2
