SELECT merchandise, depth, count(*) FILTER (page <= depth) AS review_count, review_count / count(*) AS share,
    min(review_date) FILTER (page <= depth) AS oldest_date
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM review_rows WHERE rating < 4 AND page BETWEEN 1 AND 5)
GROUP BY merchandise, depth
