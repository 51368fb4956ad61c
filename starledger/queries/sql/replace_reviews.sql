WITH complete AS (
    SELECT merchandise FROM critical_pages WHERE snapshot_date = DATE '2024-03-07'
    GROUP BY ALL HAVING count(*) = 15
)
SELECT merchandise, review_date, customer, rating, comment, overall, page, position, status, true AS refreshed
FROM sightings SEMI JOIN complete USING (merchandise) WHERE snapshot_date = DATE '2024-03-07'
UNION ALL
SELECT * EXCLUDE (words), false FROM review_rows ANTI JOIN complete USING (merchandise)
