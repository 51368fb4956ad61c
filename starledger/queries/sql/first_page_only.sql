SELECT merchandise, DATE '2024-03-07' AS snapshot_date, star, class_number AS rating_count,
    CASE WHEN capture_id IS NULL THEN 'no_capture' WHEN class_number IS NULL THEN 'bad_count' ELSE 'ok' END AS status
FROM requests LEFT JOIN (SELECT * FROM winners WHERE snapshot_date = DATE '2024-03-07') USING (url)
LEFT JOIN page_counts USING (capture_id) WHERE page = 1
