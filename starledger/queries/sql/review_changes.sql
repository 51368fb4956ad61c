WITH complete AS (
    SELECT merchandise FROM critical_pages WHERE snapshot_date = DATE '2024-03-07' GROUP BY ALL HAVING count(*) = 15
), sides AS (
    SELECT merchandise, review_date, customer, rating, overall, comment, page, position, true AS on_page
    FROM sightings WHERE snapshot_date = DATE '2024-03-07'
    UNION ALL
    SELECT merchandise, review_date, coalesce(customer, ''), rating, coalesce(overall, ''), coalesce(comment, ''),
        page, position, false
    FROM reviews
), compared AS (
    SELECT merchandise, review_date, customer, rating, overall,
        first(comment ORDER BY page, position) FILTER (NOT on_page) AS old_comment,
        first(comment ORDER BY page, position) FILTER (on_page) AS new_comment
    FROM sides SEMI JOIN complete USING (merchandise) GROUP BY ALL
)
SELECT merchandise, review_date, customer, rating, overall,
    CASE WHEN old_comment IS NULL THEN 'added' WHEN new_comment IS NULL THEN 'removed' ELSE 'edited' END AS change_type,
    old_comment, new_comment
FROM compared WHERE old_comment IS DISTINCT FROM new_comment
