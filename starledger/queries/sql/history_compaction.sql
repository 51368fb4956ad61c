WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY merchandise ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY merchandise, star_1, star_2, star_3, star_4, star_5 ORDER BY snapshot_date) AS island
    FROM daily
)
SELECT merchandise, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen,
    lead(min(snapshot_date)) OVER (PARTITION BY merchandise ORDER BY min(snapshot_date)) AS valid_to,
    count(*) AS snapshots, star_1, star_2, star_3, star_4, star_5
FROM numbered GROUP BY merchandise, island, star_1, star_2, star_3, star_4, star_5
