WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), sizes AS (
    SELECT snapshot_id, count(*) AS n, count(*) FILTER (machine_failure = 1) AS bad
    FROM usable GROUP BY ALL
)
SELECT snapshot_id, unnest([0, 1]) AS machine_failure, unnest([n - bad, bad]) AS row_count,
    unnest([n - bad, bad]) / n AS class_share
FROM sizes
