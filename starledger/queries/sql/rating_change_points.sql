WITH ends AS (
    SELECT merchandise, arg_min(total, snapshot_date) AS first_total, arg_min(points, snapshot_date) AS first_points,
        arg_max(total, snapshot_date) AS last_total, arg_max(points, snapshot_date) AS last_points
    FROM printed_daily GROUP BY merchandise
)
SELECT merchandise, snapshot_date AS split_date, total - first_total AS n_before, last_total - total AS n_after,
    (points - first_points)::DOUBLE / n_before AS m_before, (last_points - points)::DOUBLE / n_after AS m_after,
    n_before::DOUBLE * n_after / (n_before + n_after) * (m_before - m_after) ** 2 AS strength
FROM printed_daily JOIN ends USING (merchandise) WHERE n_before >= 20 AND n_after >= 20
QUALIFY row_number() OVER (PARTITION BY merchandise ORDER BY round(strength, 6) DESC, snapshot_date) = 1
