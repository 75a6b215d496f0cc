WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), measured AS (
    SELECT row_id, snapshot_id, machine_failure, fold, unnest(range(5)) AS place,
        unnest(['air_temperature_k', 'process_temperature_k', 'rotational_speed_rpm',
            'torque_nm', 'tool_wear_min']) AS feature,
        unnest([air_temperature_k, process_temperature_k, rotational_speed_rpm,
            torque_nm, tool_wear_min]) AS x
    FROM usable
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_id, feature ORDER BY x)
        + (count(*) OVER (PARTITION BY snapshot_id, feature, x) - 1) / 2 AS r
    FROM measured
), pairs AS (
    SELECT snapshot_id, a.feature AS feature_a, b.feature AS feature_b,
        5 * a.place + b.place AS pair, corr(a.r, b.r) AS rho
    FROM ranked AS a JOIN ranked AS b USING (snapshot_id, row_id)
    WHERE a.place < b.place
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
), near_peak AS (
    FROM pairs QUALIFY abs(rho) >= max(abs(rho)) OVER (PARTITION BY snapshot_id) - 1e-12
), strongest AS (
    FROM near_peak QUALIFY pair = min(pair) OVER (PARTITION BY snapshot_id)
)
SELECT snapshot_id, row_count, feature_a, feature_b, rho
FROM (SELECT snapshot_id, count(*) AS row_count FROM usable GROUP BY ALL)
LEFT JOIN strongest USING (snapshot_id)
