-- Every capture that shows a critical review. The feed of new reviews holds one such row per review.
SELECT DISTINCT merchandise, review_date, customer, star AS rating, overall, comment, capture_id
FROM requests JOIN fetches USING (url) JOIN page_reviews USING (capture_id) WHERE star <= 3 AND page IS NOT NULL
