SELECT capture_id, position, customer, comment FROM page_reviews
