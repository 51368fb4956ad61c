SELECT merchandise, star, page, url, capture_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, strlen(html) AS html_bytes
FROM requests LEFT JOIN (SELECT * FROM winners WHERE snapshot_date = DATE '2024-03-07') USING (url) WHERE page IS NOT NULL
