WITH asked AS (
    SELECT r.merchandise, r.star, r.page, w.capture_id, w.html IS NULL OR w.html = '' OR w.is_blocked AS is_bad,
        regexp_extract_all(count_hook, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS tokens
    FROM requests r
    LEFT JOIN winners w ON w.url = r.url AND w.snapshot_date = DATE '2024-03-07'
    LEFT JOIN page_counts USING (capture_id)
    WHERE r.star <= 3 AND r.page IS NOT NULL
), seen AS (
    SELECT merchandise, star,
        max(try_cast(tokens[-3].replace(',', '').regexp_extract('^[0-9]+$') AS BIGINT))
            FILTER (page = 1 AND tokens[-2] = 'with' AND tokens[-1] = 'reviews') AS announced,
        count(DISTINCT (review_date, customer, comment, overall)) FILTER (position IS NOT NULL) AS found,
        count(DISTINCT page) FILTER (is_bad)::INT AS bad_pages
    FROM asked LEFT JOIN page_reviews USING (capture_id) GROUP BY ALL
)
SELECT *, if(announced IS NULL, NULL, greatest(announced - 50, 0)) AS beyond_depth,
    if(announced IS NULL, NULL, greatest(least(announced, 50) - found, 0)) AS lost
FROM seen
