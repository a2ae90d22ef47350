-- One row per parameter entry.
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, CAST(i - 1 AS INTEGER) AS param_position, event_params[i].key AS key,
       event_params[i].value.string_value AS string_value, event_params[i].value.int_value AS int_value, event_params[i].value.double_value AS double_value
FROM (SELECT *, unnest(range(1, len(event_params) + 1)) AS i FROM web_events)
