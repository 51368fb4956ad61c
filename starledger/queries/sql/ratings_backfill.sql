WITH holes AS (
    SELECT merchandise, snapshot_date FROM captured_counts
    EXCEPT SELECT merchandise, snapshot_date FROM runs WHERE total IS NOT NULL
)
SELECT merchandise, snapshot_date, star, rating_count, coalesce(status, 'no_capture') AS status
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS star FROM holes)
LEFT JOIN captured_counts USING (merchandise, snapshot_date, star)
