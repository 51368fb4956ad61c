SELECT merchandise, url, regexp_replace(url, '(?s)ie=UTF8.*', '') || 'ie=UTF8&reviewerType=all_reviews' AS review_list_url
FROM product_catalog
