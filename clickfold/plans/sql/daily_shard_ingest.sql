-- The loaded event table holds every daily row.
SELECT * FROM web_events
