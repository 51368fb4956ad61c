SELECT capture_id, position, star AS rating, page, review_date, customer, comment, overall, status
FROM fetches JOIN suffixes ON ends_with(url, suffix) JOIN page_reviews USING (capture_id)
WHERE page IS NOT NULL AND star <= 3
