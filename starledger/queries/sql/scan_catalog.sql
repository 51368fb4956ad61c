SELECT merchandise, url FROM product_catalog
