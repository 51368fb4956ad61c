SELECT capture_id, position, title_a, title_span, overall FROM blocks JOIN page_reviews USING (capture_id, position)
