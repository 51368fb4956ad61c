WITH RECURSIVE links AS (
    SELECT a.customer AS one, b.customer AS other
    FROM signed_reviews a JOIN signed_reviews b USING (merchandise, rating)
    WHERE rating = 1 AND a.customer <> b.customer AND abs(a.review_date - b.review_date) <= 3
    GROUP BY ALL HAVING count(DISTINCT merchandise) >= 3
), reach(one, other) AS (
    SELECT one, one FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS customer, min(other) AS ring, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.one = reach.one) AS links
FROM reach GROUP BY one HAVING count(*) >= 3
