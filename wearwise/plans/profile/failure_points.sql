WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), points AS (
    SELECT unnest(['temperatures', 'speed_torque']) AS plane,
        unnest([air_temperature_k, rotational_speed_rpm]) AS x,
        unnest([process_temperature_k, torque_nm]) AS y
    FROM usable WHERE machine_failure = 1
)
SELECT plane, x AS x_value, y AS y_value, count(*) AS failures FROM points GROUP BY ALL
