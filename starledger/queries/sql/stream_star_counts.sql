SELECT merchandise, snapshot_date, star, capture_id, rating_count, status FROM captured_counts
