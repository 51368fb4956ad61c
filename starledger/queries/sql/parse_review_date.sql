SELECT date_text, count(*) AS block_count, review_date FROM blocks JOIN page_reviews USING (capture_id, position) GROUP BY ALL
