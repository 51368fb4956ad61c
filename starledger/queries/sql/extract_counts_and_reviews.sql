WITH per_page AS (
    SELECT capture_id, list(struct_pack(date_text, customer, comment, title_a, title_span) ORDER BY position) AS shown
    FROM blocks GROUP BY capture_id
)
SELECT left(url, -length(suffix)) AS stem, snapshot_date, star, page, capture_id,
    if(page = 1, class_number, NULL) AS rating_count,
    if(page = 1, if(class_number IS NULL, 'bad_count', 'ok'), NULL) AS status,
    if(star <= 3, coalesce(shown, []), NULL) AS blocks
FROM winners JOIN suffixes ON ends_with(url, suffix) JOIN page_counts USING (capture_id) LEFT JOIN per_page USING (capture_id)
WHERE page = 1 OR (page > 1 AND star <= 3)
