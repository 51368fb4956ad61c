SELECT capture_id, count_hook, count_class,
    coalesce(list(struct_pack(date_text, customer, comment, title_a, title_span) ORDER BY position)
        FILTER (position IS NOT NULL), []) AS blocks
FROM page_counts LEFT JOIN blocks USING (capture_id) GROUP BY capture_id, count_hook, count_class
