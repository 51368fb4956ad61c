SELECT CASE WHEN merchandise IS NULL THEN 'no_name' WHEN url IS NULL THEN 'no_url'
        WHEN merchandise IN (SELECT merchandise FROM products) THEN 'accepted' ELSE 'conflict' END AS verdict,
    count(*) AS catalog_rows, count(DISTINCT [merchandise, url]) AS entries,
    count(DISTINCT [merchandise, url]) FILTER (NOT contains(url, 'ie=UTF8')) AS without_marker
FROM product_catalog GROUP BY 1
