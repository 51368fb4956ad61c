WITH baselines AS (
    SELECT merchandise, arg_max([star_1, star_2, star_3], (snapshot_date, run_seq)) AS old_counts FROM runs
    WHERE snapshot_date <= DATE '2024-02-26' AND list_count([star_1, star_2, star_3]) = 3 GROUP BY ALL
), readings AS (
    SELECT merchandise, list(rating_count ORDER BY star) AS new_counts FROM captured_counts
    WHERE snapshot_date = DATE '2024-03-07' AND star <= 3 GROUP BY ALL HAVING count(rating_count) = 3
), reasons AS (
    SELECT merchandise, CASE WHEN old_counts IS NULL THEN 'no_baseline' WHEN new_counts IS NULL THEN 'unread'
        WHEN old_counts <> new_counts THEN 'moved' ELSE 'steady' END AS reason
    FROM products LEFT JOIN baselines USING (merchandise) LEFT JOIN readings USING (merchandise)
), renewed AS (
    SELECT merchandise FROM critical_pages JOIN reasons USING (merchandise)
    WHERE snapshot_date = DATE '2024-03-07' AND reason <> 'steady' GROUP BY ALL HAVING count(*) = 15
), earlier AS (SELECT merchandise, count(*) AS row_count FROM review_rows GROUP BY ALL),
later AS (
    SELECT merchandise, count(*) AS row_count, max(review_date) AS latest_review_date FROM (
        SELECT merchandise, review_date FROM sightings SEMI JOIN renewed USING (merchandise)
        WHERE snapshot_date = DATE '2024-03-07'
        UNION ALL SELECT merchandise, review_date FROM review_rows ANTI JOIN renewed USING (merchandise)
    ) GROUP BY ALL
)
SELECT merchandise, coalesce(reason, 'untracked') AS reason, merchandise IN (FROM renewed) AS refreshed,
    coalesce(earlier.row_count, 0) AS rows_before, coalesce(later.row_count, 0) AS rows_after, latest_review_date
FROM reasons FULL JOIN earlier USING (merchandise) LEFT JOIN later USING (merchandise)
