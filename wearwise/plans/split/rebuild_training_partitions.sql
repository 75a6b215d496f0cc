WITH stacked AS (
    SELECT *, 'rebuilt' AS side FROM source_rows ANTI JOIN holdout_rows USING (row_id)
    UNION ALL BY NAME SELECT *, 'stored' AS side FROM training_rows
), matched AS (
    SELECT snapshot_id, side, count(*) OVER (
        PARTITION BY snapshot_id, row_id, product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure
    ) = 1 AS is_alone
    FROM stacked
)
SELECT snapshot_id,
    count(*) FILTER (side = 'rebuilt') AS rebuilt_rows,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'rebuilt' AND is_alone) AS only_rebuilt,
    count(*) FILTER (side = 'stored' AND is_alone) AS only_stored,
    CASE WHEN stored_rows = 0 THEN 'written' WHEN bool_or(is_alone) THEN 'drift'
        ELSE 'unchanged' END AS outcome
FROM matched GROUP BY snapshot_id
