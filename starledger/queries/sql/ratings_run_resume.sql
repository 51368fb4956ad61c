WITH stopped AS (SELECT snapshot_date, run_seq FROM rating_history ORDER BY ALL DESC LIMIT 1),
stored AS (SELECT * FROM history_rows JOIN stopped USING (snapshot_date, run_seq)),
lacking AS (
    SELECT merchandise, star, (SELECT snapshot_date FROM stopped) AS snapshot_date, (SELECT run_seq FROM stopped) AS run_seq
    FROM requests ANTI JOIN stored USING (merchandise, star) WHERE page IS NULL AND EXISTS (FROM stopped)
)
SELECT merchandise, star, snapshot_date, run_seq, rating_count, status, false AS added FROM stored
UNION ALL
SELECT merchandise, star, snapshot_date, run_seq, rating_count, coalesce(status, 'no_capture'), true
FROM lacking LEFT JOIN captured_counts USING (merchandise, snapshot_date, star)
