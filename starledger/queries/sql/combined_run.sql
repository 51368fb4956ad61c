WITH complete AS (
    SELECT merchandise FROM critical_pages WHERE snapshot_date = DATE '2024-03-07' AND page <= 2
    GROUP BY ALL HAVING count(*) = 6
), afterwards AS (
    SELECT merchandise, review_date FROM sightings SEMI JOIN complete USING (merchandise)
    WHERE snapshot_date = DATE '2024-03-07' AND page <= 2
    UNION ALL SELECT merchandise, review_date FROM review_rows ANTI JOIN complete USING (merchandise)
), first_pages AS (
    SELECT merchandise, star, class_number FROM answers JOIN page_counts USING (capture_id)
    WHERE snapshot_date = DATE '2024-03-07' AND page = 1
)
SELECT merchandise,
    max(class_number) FILTER (star = 1) AS star_1, max(class_number) FILTER (star = 2) AS star_2,
    max(class_number) FILTER (star = 3) AS star_3, max(class_number) FILTER (star = 4) AS star_4,
    max(class_number) FILTER (star = 5) AS star_5,
    star_1 + star_2 + star_3 + star_4 + star_5 AS total,
    printf('%.3f', sum(star * class_number)::DOUBLE / nullif(total, 0))::DOUBLE AS average,
    merchandise IN (SELECT merchandise FROM complete) AS refreshed,
    (SELECT count(*) FROM afterwards a WHERE a.merchandise = products.merchandise) AS review_count,
    (SELECT max(review_date) FROM afterwards a WHERE a.merchandise = products.merchandise) AS latest_review_date
FROM products LEFT JOIN first_pages USING (merchandise) GROUP BY merchandise
