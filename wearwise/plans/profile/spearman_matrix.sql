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
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x)
        + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
    FROM measured
), observed AS (
    SELECT 5 * a.place + b.place AS pair,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.r, b.r), NULL) AS rho
    FROM ranked AS a JOIN ranked AS b USING (row_id) GROUP BY ALL
), matrix AS (
    SELECT pair, rho, if(pair // 5 < pair % 5, abs(rho), NULL) AS strength,
        ['air_temperature_k', 'process_temperature_k', 'rotational_speed_rpm',
            'torque_nm', 'tool_wear_min'] AS names
    FROM range(25) AS pairs(pair) LEFT JOIN observed USING (pair)
)
SELECT names[pair // 5 + 1] AS feature_a, names[pair % 5 + 1] AS feature_b, rho,
    pair IS NOT DISTINCT FROM (
        SELECT min(pair) FROM matrix WHERE strength >= (SELECT max(strength) FROM matrix) - 1e-12
    ) AS is_strongest
FROM matrix
