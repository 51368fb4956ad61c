SELECT host, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS capture_count,
    count(*) - count(html) AS no_html, count(*) FILTER (is_blocked) AS blocked,
    (no_html + blocked) / capture_count AS failure_share
FROM fetches GROUP BY host, hour_start
