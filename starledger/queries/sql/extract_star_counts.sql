SELECT capture_id, url, snapshot_date, rating_count, coalesce(status, 'no_capture') AS status
FROM fetches LEFT JOIN page_counts USING (capture_id)
