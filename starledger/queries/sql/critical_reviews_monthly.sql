WITH months AS (
    SELECT merchandise, date_trunc('month', review_date)::DATE AS month_start,
        count(*) FILTER (rating = 1) AS star_1, count(*) FILTER (rating = 2) AS star_2, count(*) FILTER (rating = 3) AS star_3,
        count(*) AS review_count, count(*) FILTER (comment NOT IN ('', 'NoneValue')) AS with_text
    FROM unique_reviews WHERE rating BETWEEN 1 AND 3 GROUP BY merchandise, month_start
)
SELECT m.*, if(m.month_start IS NULL, NULL, coalesce(p.review_count, 0)) AS previous_count
FROM months m LEFT JOIN months p ON p.merchandise = m.merchandise AND p.month_start + INTERVAL 1 MONTH = m.month_start
