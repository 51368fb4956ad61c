WITH month_ends AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM daily JOIN products USING (merchandise)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY merchandise, month_start)
)
SELECT month_start, grouping(host) = 1 AS all_hosts, host, count(*) AS products, sum(m.total)::BIGINT AS total,
    sum(points) / nullif(sum(m.total), 0) AS pooled_mean,
    sum(star_1 + star_2 + star_3) / nullif(sum(m.total), 0) AS critical_share
FROM month_ends m GROUP BY month_start, ROLLUP (host)
