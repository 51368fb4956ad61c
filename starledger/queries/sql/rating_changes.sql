SELECT d.merchandise, d.snapshot_date, (d.snapshot_date - p.snapshot_date)::INT AS days,
    d.star_1 - p.star_1 AS delta_1, d.star_2 - p.star_2 AS delta_2, d.star_3 - p.star_3 AS delta_3,
    d.star_4 - p.star_4 AS delta_4, d.star_5 - p.star_5 AS delta_5, d.total - p.total AS total_delta,
    least(delta_1, delta_2, delta_3, delta_4, delta_5) < 0 AS shrank,
    if(shrank, NULL, (d.points - p.points)::DOUBLE / nullif(total_delta, 0)) AS incoming_mean
FROM daily d ASOF JOIN daily p ON d.merchandise = p.merchandise AND d.snapshot_date > p.snapshot_date
