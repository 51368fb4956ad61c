WITH audiences AS (
    SELECT merchandise, customer, count(*) OVER (PARTITION BY merchandise) AS size
    FROM signed_reviews GROUP BY merchandise, customer
)
SELECT a.merchandise AS merchandise_a, b.merchandise AS merchandise_b, count(*) AS shared_reviewers,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.customer = b.customer AND a.merchandise < b.merchandise
GROUP BY a.merchandise, b.merchandise, a.size, b.size HAVING count(*) >= 2
