-- Spellings of each item id's name.
WITH l AS (SELECT u.item_id AS item_id, u.item_name AS item_name FROM (SELECT unnest(items) AS u FROM web_events)),
n AS (SELECT item_id, item_name, count(*) AS c FROM l WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT item_id, CAST(sum(c) AS BIGINT) AS lines, count(item_name) AS name_variants,
       arg_min_null(item_name, struct_pack(c := -c, v := item_name)) FILTER (WHERE item_name IS NOT NULL) AS main_name,
       CAST(coalesce(sum(c) FILTER (WHERE item_name IS NULL), 0) AS BIGINT) AS null_name_lines
FROM n GROUP BY 1
