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
), pinned(feature, pinned_min, pinned_max) AS (
    VALUES ('air_temperature_k', 295.3e0, 304.5e0), ('process_temperature_k', 305.7e0, 313.8e0),
        ('rotational_speed_rpm', 1168, 2886), ('torque_nm', 3.8e0, 76.6e0), ('tool_wear_min', 0, 253)
)
SELECT feature, pinned_min, pinned_max, min(x) AS training_min, max(x) AS training_max,
    count(*) FILTER (x < pinned_min OR x > pinned_max) AS rows_outside,
    coalesce(min(x) = pinned_min AND max(x) = pinned_max, false) AS pins_match
FROM pinned LEFT JOIN measured USING (feature)
GROUP BY feature, pinned_min, pinned_max
