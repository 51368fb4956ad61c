WITH tries AS (SELECT *, coalesce(html <> '' AND NOT is_blocked, false) AS usable FROM fetches),
urls AS (
    SELECT host, snapshot_date, count(*) - 1 AS extra, bool_or(usable) AS ever,
        first(usable ORDER BY fetched_at, capture_id) AS at_first,
        bool_or(usable AND capture_id IN (SELECT capture_id FROM winners)) AS at_last
    FROM tries GROUP BY host, snapshot_date, url
)
SELECT host, snapshot_date, count(*) AS url_count, sum(extra)::BIGINT AS retries,
    count(*) FILTER (NOT at_first) AS failed_at_first, count(*) FILTER (at_last AND NOT at_first) AS rescued,
    count(*) FILTER (ever AND NOT at_last) AS spoiled
FROM urls GROUP BY host, snapshot_date
