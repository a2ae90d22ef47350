-- The job table holds one row per job id.
SELECT * FROM query_jobs
