WITH contents AS (
    SELECT url, snapshot_date, capture_id, strlen(html) AS html_bytes, (count_hook, count_class, (
        SELECT list((date_text, customer, comment, title_a, title_span) ORDER BY position)
        FROM blocks WHERE blocks.capture_id = winners.capture_id
    )) AS content
    FROM winners JOIN page_counts USING (capture_id)
), changes AS (
    SELECT * FROM contents QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY url ORDER BY snapshot_date)
)
SELECT c.url, c.snapshot_date AS first_date, c.capture_id, list(p.snapshot_date ORDER BY p.snapshot_date) AS dates,
    c.html_bytes, (sum(p.html_bytes) - c.html_bytes)::BIGINT AS freed_bytes
FROM contents p ASOF JOIN changes c ON p.url = c.url AND p.snapshot_date >= c.snapshot_date
GROUP BY c.url, c.snapshot_date, c.capture_id, c.html_bytes
