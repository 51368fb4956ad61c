SELECT merchandise, coalesce(listed, 0) AS catalog_rows, last_snapshot_date IS NOT NULL AS has_history,
    reviewed IS NOT NULL AS has_reviews,
    CASE WHEN listed IS NULL THEN 'retired' WHEN has_history THEN 'known' ELSE 'new' END AS state, last_snapshot_date
FROM (SELECT merchandise, count(*) AS listed FROM product_catalog WHERE merchandise IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT merchandise, max(snapshot_date) AS last_snapshot_date FROM rating_history GROUP BY ALL) USING (merchandise)
FULL JOIN (SELECT DISTINCT merchandise, true AS reviewed FROM reviews) USING (merchandise)
