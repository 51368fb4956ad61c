SELECT merchandise, DATE '2024-03-07' AS snapshot_date,
    (SELECT coalesce(max(run_seq), 0) + 1 FROM rating_history) AS run_seq,
    max(rating_count) FILTER (star = 1) AS star_1, max(rating_count) FILTER (star = 2) AS star_2,
    max(rating_count) FILTER (star = 3) AS star_3, max(rating_count) FILTER (star = 4) AS star_4,
    max(rating_count) FILTER (star = 5) AS star_5,
    star_1 + star_2 + star_3 + star_4 + star_5 AS total,
    ((2000 * sum(star * rating_count) + total) // nullif(2 * total, 0)) / 1000 AS average,
    merchandise NOT IN (SELECT merchandise FROM rating_history) AS is_new
FROM products LEFT JOIN (SELECT * FROM captured_counts WHERE snapshot_date = DATE '2024-03-07') USING (merchandise)
GROUP BY merchandise
