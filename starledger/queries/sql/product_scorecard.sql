WITH latest AS (SELECT * FROM daily QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY merchandise)),
changes AS (
    SELECT l.merchandise, (l.thousandths - p.thousandths) / 1000 AS average_change
    FROM latest l ASOF JOIN daily p ON l.merchandise = p.merchandise AND l.snapshot_date - 28 >= p.snapshot_date
), newest AS (
    SELECT * FROM review_rows WHERE review_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchandise ORDER BY review_date DESC, page, rating, position) = 1
)
SELECT merchandise, snapshot_date, total, average, average_change,
    (SELECT count(*) FROM review_rows r WHERE r.merchandise = products.merchandise) AS review_count,
    review_date AS latest_review_date, overall AS latest_title
FROM products LEFT JOIN latest USING (merchandise) LEFT JOIN changes USING (merchandise) LEFT JOIN newest USING (merchandise)
