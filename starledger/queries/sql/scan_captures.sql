SELECT capture_id, url, snapshot_date, make_timestamp(epoch_us(fetched_at)) AS fetched_at, strlen(html) AS html_bytes
FROM fetches
