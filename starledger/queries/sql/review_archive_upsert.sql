SELECT merchandise, review_date, customer, rating, overall,
    first(comment ORDER BY snapshot_date DESC NULLS LAST, page, position) AS comment,
    bool_or(snapshot_date IS NULL) AS was_stored, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM (
    SELECT merchandise, review_date, customer, rating, overall, comment, page, position, snapshot_date FROM sightings
    UNION ALL
    SELECT merchandise, review_date, coalesce(customer, ''), rating, coalesce(overall, ''), coalesce(comment, ''),
        page, position, NULL
    FROM reviews
)
GROUP BY merchandise, review_date, customer, rating, overall
