SELECT r.*, b.snapshot_date AS before_date, b.average AS before_average,
    a.snapshot_date AS after_date, a.average AS after_average
FROM (SELECT merchandise, review_date, count(*) AS review_count FROM unique_reviews WHERE review_date IS NOT NULL GROUP BY ALL) r
LEFT JOIN daily b ON b.merchandise = r.merchandise AND r.review_date - b.snapshot_date BETWEEN 1 AND 7
LEFT JOIN daily a ON a.merchandise = r.merchandise AND a.snapshot_date - r.review_date BETWEEN 7 AND 14
QUALIFY row_number() OVER (PARTITION BY r.merchandise, r.review_date ORDER BY b.snapshot_date DESC, a.snapshot_date) = 1
