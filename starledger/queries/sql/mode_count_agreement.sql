WITH printed AS (
    SELECT left(url, -length(suffix)) AS stem, snapshot_date, star, page, rating_count, class_number
    FROM winners JOIN suffixes ON ends_with(url, suffix) JOIN page_counts USING (capture_id)
)
SELECT CASE WHEN contains(stem, '://') THEN regexp_extract(stem, '://([^/]*)', 1) END AS host, snapshot_date,
    count(*) FILTER (r.rating_count = c.class_number) AS agreeing,
    count(*) FILTER (r.rating_count <> c.class_number) AS differing,
    count(*) FILTER (c.class_number IS NULL) AS only_ratings, count(*) FILTER (r.rating_count IS NULL) AS only_combined,
    max(abs(r.rating_count - c.class_number)) AS greatest_difference
FROM printed r JOIN printed c USING (stem, snapshot_date, star)
WHERE r.page IS NULL AND c.page = 1 AND coalesce(r.rating_count, c.class_number) IS NOT NULL GROUP BY 1, 2
