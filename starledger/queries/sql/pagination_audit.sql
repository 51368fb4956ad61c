SELECT merchandise, rating, count(*) AS row_count, max(page) AS last_page,
    count(*) - count(DISTINCT struct_pack(review_date, customer, comment, overall)) AS repeats,
    count(DISTINCT page) FILTER (page < final_page AND page_rows <= 9) AS short_pages,
    count(*) FILTER (review_date > previous_date) AS out_of_order
FROM (
    SELECT *, max(page) OVER (PARTITION BY merchandise, rating) AS final_page,
        count(*) OVER (PARTITION BY merchandise, rating, page) AS page_rows,
        lag(review_date IGNORE NULLS) OVER (PARTITION BY merchandise, rating ORDER BY page, position) AS previous_date
    FROM review_rows
)
GROUP BY merchandise, rating
