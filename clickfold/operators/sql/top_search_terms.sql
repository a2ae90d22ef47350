-- Ten most frequent raw search terms.
SELECT (list_filter(event_params, lambda p: p.key = 'search_term')[1]).value.string_value AS search_keyword, count(*) AS search_count
FROM web_events WHERE event_name = 'view_search_results' AND (list_filter(event_params, lambda p: p.key = 'search_term')[1]).value.string_value IS NOT NULL
GROUP BY 1 ORDER BY search_count DESC, search_keyword NULLS FIRST LIMIT 10
