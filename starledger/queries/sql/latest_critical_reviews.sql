SELECT merchandise, row_number() OVER (PARTITION BY merchandise ORDER BY review_date DESC, rating, min([page, position]))::INT
        AS place,
    review_date, rating, customer, overall, comment
FROM reviews WHERE rating BETWEEN 1 AND 3 AND review_date IS NOT NULL
GROUP BY merchandise, review_date, rating, customer, overall, comment QUALIFY place <= 5
