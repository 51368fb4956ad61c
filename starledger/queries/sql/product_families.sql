WITH RECURSIVE links(one, other) AS (
    SELECT a.merchandise, b.merchandise
    FROM product_catalog a JOIN product_catalog b ON split_part(a.url, 'ie=UTF8', 1) = split_part(b.url, 'ie=UTF8', 1)
    WHERE a.url IS NOT NULL AND b.url IS NOT NULL AND b.merchandise IS NOT NULL
    UNION
    SELECT a.merchandise, b.merchandise
    FROM signed_reviews a JOIN signed_reviews b USING (customer, review_date, rating, comment)
    WHERE comment NOT IN ('', 'NoneValue')
), reach(one, other) AS (
    SELECT merchandise, merchandise FROM (SELECT merchandise FROM product_catalog UNION SELECT merchandise FROM reviews)
    UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS merchandise, min(other) AS family, count(*) AS family_size FROM reach WHERE one IS NOT NULL GROUP BY one
