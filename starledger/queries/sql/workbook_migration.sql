WITH counts AS (
    SELECT 1 AS origin, merchandise, snapshot_date, run_seq, star, rating_count FROM sheet_rows
    UNION ALL
    SELECT 2, merchandise, snapshot_date, run_seq, star, rating_count FROM history_rows WHERE star BETWEEN 1 AND 5
    UNION ALL
    SELECT 3, merchandise, DATE '2024-03-07', 0, star, rating_count
    FROM products LEFT JOIN (SELECT * FROM captured_counts WHERE snapshot_date = DATE '2024-03-07') USING (merchandise)
)
SELECT merchandise, row_number() OVER (PARTITION BY merchandise ORDER BY snapshot_date, origin, run_seq) AS run_no,
    snapshot_date, ['sheet', 'history', 'run'][origin] AS source,
    max(rating_count) FILTER (star = 1) AS star_1, max(rating_count) FILTER (star = 2) AS star_2,
    max(rating_count) FILTER (star = 3) AS star_3, max(rating_count) FILTER (star = 4) AS star_4,
    max(rating_count) FILTER (star = 5) AS star_5,
    star_1 + star_2 + star_3 + star_4 + star_5 AS total,
    sign(sum(star * rating_count)) * sign(total)
        * ((2000 * abs(sum(star * rating_count)) + abs(total)) // nullif(2 * abs(total), 0)) / 1000 AS average
FROM counts GROUP BY origin, merchandise, snapshot_date, run_seq
