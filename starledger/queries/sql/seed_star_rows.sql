SELECT merchandise, unnest([1, 2, 3, 4, 5]) AS star, NULL::BIGINT AS rating_count
FROM (SELECT merchandise FROM product_catalog WHERE merchandise IS NOT NULL EXCEPT SELECT merchandise FROM rating_history)
