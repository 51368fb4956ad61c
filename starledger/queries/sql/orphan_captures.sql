SELECT url, count(*) AS capture_count, coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes, max(snapshot_date) AS last_date
FROM fetches ANTI JOIN requests USING (url) GROUP BY url
