SELECT merchandise, page, rating, position,
    row_number() OVER (PARTITION BY merchandise ORDER BY page, rating, position)::INT AS row_no
FROM review_rows
