WITH first_refresh AS (
    SELECT merchandise FROM critical_pages WHERE snapshot_date = DATE '2024-03-05' AND page <= 2
    GROUP BY ALL HAVING count(*) = 6
), last_refresh AS (
    SELECT merchandise FROM critical_pages WHERE snapshot_date = DATE '2024-03-07' GROUP BY ALL HAVING count(*) = 15
), earlier_reviews AS (
    SELECT merchandise, review_date FROM sightings SEMI JOIN first_refresh USING (merchandise)
    WHERE snapshot_date = DATE '2024-03-05' AND page <= 2
    UNION ALL SELECT merchandise, review_date FROM review_rows ANTI JOIN first_refresh USING (merchandise)
), all_reviews AS (
    SELECT 'restored' AS state, * FROM earlier_reviews
    UNION ALL SELECT 'latest', * FROM earlier_reviews ANTI JOIN last_refresh USING (merchandise)
    UNION ALL SELECT 'latest', merchandise, review_date FROM sightings SEMI JOIN last_refresh USING (merchandise)
    WHERE snapshot_date = DATE '2024-03-07'
), snapshots AS (
    SELECT ['latest', 'restored'] AS states, merchandise, snapshot_date, 0 AS age, run_seq, count(*) AS n,
        if(count(rating_count) FILTER (star BETWEEN 1 AND 5) = 5, sum(rating_count) FILTER (star BETWEEN 1 AND 5), NULL) AS total
    FROM history_rows GROUP BY merchandise, snapshot_date, run_seq
    UNION ALL
    SELECT ['latest', 'restored'], merchandise, DATE '2024-03-06', 1, 0, 5, if(count(rating_count) = 5, sum(rating_count), NULL)
    FROM products LEFT JOIN (SELECT * FROM captured_counts WHERE snapshot_date = DATE '2024-03-06') USING (merchandise)
    GROUP BY merchandise
    UNION ALL
    SELECT ['latest'], merchandise, DATE '2024-03-07', 2, 0, 5, if(count(class_number) = 5, sum(class_number), NULL)
    FROM products LEFT JOIN (
        SELECT merchandise, class_number FROM answers JOIN page_counts USING (capture_id)
        WHERE snapshot_date = DATE '2024-03-07' AND page = 1
    ) USING (merchandise) GROUP BY merchandise
)
SELECT state, merchandise, coalesce(n, 0)::BIGINT AS history_rows, last_snapshot_date, last_total::BIGINT AS last_total,
    coalesce(m, 0) AS review_rows, latest_review_date
FROM (
    SELECT state, merchandise, sum(n) AS n, max(snapshot_date) AS last_snapshot_date,
        arg_max_null(total, (snapshot_date, age, run_seq)) AS last_total
    FROM (SELECT unnest(states) AS state, * FROM snapshots) GROUP BY ALL
) FULL JOIN (
    SELECT state, merchandise, count(*) AS m, max(review_date) AS latest_review_date FROM all_reviews GROUP BY ALL
) USING (state, merchandise)
