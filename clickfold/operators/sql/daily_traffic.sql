-- Distinct clients and rows of shard 20261015.
SELECT count(DISTINCT user_pseudo_id) AS users, count(*) AS total_events FROM web_events WHERE table_suffix = '20261015'
