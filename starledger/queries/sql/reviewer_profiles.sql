SELECT customer, count(*) AS review_count, count(DISTINCT merchandise) AS products, avg(rating) AS mean_rating,
    min(review_date) AS first_date, max(review_date) AS last_date, max(on_that_day) AS busiest_day_count
FROM (SELECT *, count(review_date) OVER (PARTITION BY customer, review_date) AS on_that_day FROM signed_reviews)
GROUP BY customer HAVING count(DISTINCT merchandise) >= 2
