SELECT url, snapshot_date, attempts, capture_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    strlen(html) AS html_bytes
FROM (SELECT url, snapshot_date, count(*) AS attempts FROM fetches GROUP BY ALL)
LEFT JOIN winners USING (url, snapshot_date)
