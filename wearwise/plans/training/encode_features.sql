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
), scaled AS (
    SELECT row_id, place, (x - avg(x) OVER every_row)
        / if(min(x) OVER every_row < max(x) OVER every_row, stddev_pop(x) OVER every_row, 1) AS z
    FROM measured WINDOW every_row AS (PARTITION BY feature)
)
SELECT row_id, machine_failure, (product_type = 'L')::DOUBLE AS type_l,
    (product_type = 'M')::DOUBLE AS type_m, (product_type = 'H')::DOUBLE AS type_h,
    zs[1] AS air_z, zs[2] AS process_z, zs[3] AS speed_z, zs[4] AS torque_z, zs[5] AS wear_z,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY machine_failure)) AS class_weight
FROM usable
JOIN (SELECT row_id, list(z ORDER BY place) AS zs FROM scaled GROUP BY ALL) USING (row_id)
