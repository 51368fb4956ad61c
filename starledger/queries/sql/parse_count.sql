SELECT 'count_hook' AS element, count_hook AS text, count(*) AS capture_count, hook_number AS rating_count
FROM page_counts WHERE count_hook IS NOT NULL GROUP BY count_hook, hook_number
UNION ALL
SELECT 'count_class', count_class, count(*), class_number
FROM page_counts WHERE count_class IS NOT NULL GROUP BY count_class, class_number
