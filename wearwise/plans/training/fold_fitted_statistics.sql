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
), wanted AS (
    SELECT k::INT AS k, unnest(['air_temperature_k', 'process_temperature_k',
        'rotational_speed_rpm', 'torque_nm', 'tool_wear_min']) AS name
    FROM range(5) AS folds(k)
)
SELECT k AS fold, name AS feature, count(x) AS fitted_rows, avg(x) AS mean_value,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value,
    count(x) / nullif(2 * count(*) FILTER (machine_failure = 1), 0) AS failure_weight,
    count(x) / nullif(2 * count(*) FILTER (machine_failure = 0), 0) AS no_failure_weight
FROM wanted LEFT JOIN measured ON feature = name AND fold != k AND fold BETWEEN 0 AND 4
GROUP BY k, name
