WITH judged AS (
    SELECT snapshot_id, machine_failure,
        14 - list_count([product_id, product_type]) - len([x FOR x IN [
            udi, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf] IF NOT isnan(x)]) AS gaps,
        product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260 AS is_usable
    FROM source_rows
)
SELECT snapshot_id, count(*) AS row_count, sum(gaps)::BIGINT AS missing_cells,
    count(*) FILTER (is_usable) AS usable_rows,
    count(*) FILTER (is_usable AND machine_failure = 1) AS failures,
    failures / nullif(usable_rows, 0) AS prevalence,
    CASE sign(count(*) - expected_rows) WHEN -1 THEN 'short' WHEN 0 THEN 'complete'
        WHEN 1 THEN 'over' ELSE 'unknown' END AS completeness
FROM judged LEFT JOIN snapshots USING (snapshot_id)
GROUP BY snapshot_id, expected_rows
