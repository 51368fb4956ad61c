WITH needed AS (
    SELECT r.*, w.capture_id
    FROM requests r LEFT JOIN winners w ON w.url = r.url AND w.snapshot_date = DATE '2024-03-07'
    WHERE page = 1 OR (page > 1 AND star <= 3)
)
SELECT merchandise, star, page, 'no_capture' AS error, url, 1::BIGINT AS occurrences FROM needed WHERE capture_id IS NULL
UNION ALL
SELECT merchandise, star, page, 'bad_count', url, 1
FROM needed JOIN page_counts USING (capture_id) WHERE page = 1 AND class_number IS NULL
UNION ALL
SELECT merchandise, star, page, 'bad_date', url, count(*)
FROM needed JOIN page_reviews USING (capture_id) WHERE star <= 3 AND review_date IS NULL GROUP BY ALL
