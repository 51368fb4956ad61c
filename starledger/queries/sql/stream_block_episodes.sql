WITH steps AS (
    SELECT host, url, make_timestamp(epoch_us(fetched_at)) AS moment,
        fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) + INTERVAL 300 SECOND AS starts
    FROM fetches WHERE is_blocked
)
SELECT host, min(moment) AS first_at, max(moment) AS last_at, count(*) AS capture_count, count(DISTINCT url) AS url_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host ORDER BY moment) AS episode FROM steps)
GROUP BY host, episode HAVING count(*) >= 3
