SELECT merchandise, url, count(*) AS copies,
    CASE WHEN merchandise IS NULL THEN 'no_name' WHEN url IS NULL THEN 'no_url'
        WHEN merchandise IN (SELECT merchandise FROM products) THEN 'accepted' ELSE 'conflict' END AS verdict,
    contains(url, 'ie=UTF8') AS has_marker, if(url IS NULL, NULL, split_part(url, 'ie=UTF8', 1)) AS stem
FROM product_catalog GROUP BY merchandise, url
