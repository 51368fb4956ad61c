WITH complete AS (SELECT merchandise, snapshot_date FROM critical_pages WHERE page <= 2 GROUP BY ALL HAVING count(*) = 6)
SELECT merchandise, page, rating, position, snapshot_date, review_date, customer, comment, overall, status
FROM sightings
JOIN (SELECT merchandise, max(snapshot_date) AS snapshot_date FROM complete GROUP BY ALL) USING (merchandise, snapshot_date)
WHERE page <= 2
