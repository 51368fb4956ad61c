WITH latest AS (SELECT * FROM daily QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY merchandise)),
scored AS (
    SELECT merchandise, host, total,
        points * sum(total) OVER () + 50 * sum(points) OVER () AS numerator, (total + 50) * sum(total) OVER () AS denominator,
        ((2000000 * numerator + denominator) // (2 * denominator)) / 1000000 AS score
    FROM products JOIN latest USING (merchandise) WHERE total > 0
)
SELECT merchandise, host, total, score, rank() OVER (ORDER BY score DESC) AS overall_rank,
    rank() OVER (PARTITION BY host ORDER BY score DESC) AS host_rank
FROM scored
