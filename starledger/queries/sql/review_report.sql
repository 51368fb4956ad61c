SELECT merchandise, row_number() OVER (PARTITION BY merchandise ORDER BY page, rating, position)::INT AS row_no,
    strftime(review_date, '%Y-%m-%d') AS review_date, customer, rating, comment, overall
FROM review_rows WHERE rating < 4
