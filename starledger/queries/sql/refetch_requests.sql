WITH needed AS (SELECT url, count(*) AS products FROM requests WHERE page IS NULL OR star <= 3 GROUP BY url),
tried AS (SELECT url, count(*) AS tries FROM fetches WHERE snapshot_date = DATE '2024-03-07' GROUP BY url)
SELECT url,
    CASE WHEN tries IS NULL THEN 'never_fetched' WHEN html IS NULL THEN 'no_html' WHEN html = '' THEN 'empty'
        WHEN is_blocked THEN 'blocked' END AS reason,
    coalesce(tries, 0) AS attempts, needed.products
FROM needed LEFT JOIN tried USING (url)
LEFT JOIN (SELECT * FROM winners WHERE snapshot_date = DATE '2024-03-07') USING (url)
WHERE reason IS NOT NULL
