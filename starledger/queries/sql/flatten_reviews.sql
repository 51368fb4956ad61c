SELECT merchandise, review_date, customer, rating, comment, overall, page, position, status
FROM sightings WHERE snapshot_date = DATE '2024-03-07'
