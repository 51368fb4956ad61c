SELECT merchandise, url FROM product_catalog ANTI JOIN rating_history USING (merchandise) WHERE merchandise IS NOT NULL
