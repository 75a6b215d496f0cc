WITH judged AS (
    SELECT row_id, snapshot_id, [
        if(14 - list_count([product_id, product_type]) - len([x FOR x IN [
            udi, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf] IF NOT isnan(x)]) > 0,
            'missing', NULL),
        if(product_type NOT IN ('L', 'M', 'H'), 'type', NULL),
        if(len([m FOR m IN [
            [air_temperature_k, 295, 305], [process_temperature_k, 305, 315],
            [rotational_speed_rpm, 1000, 3000], [torque_nm, 0, 80], [tool_wear_min, 0, 260]
        ] IF NOT isnan(m[1]) AND m[1] NOT BETWEEN m[2] AND m[3]]) > 0, 'range', NULL),
        if(least(machine_failure, twf, hdf, pwf, osf, rnf) < 0
            OR greatest(machine_failure, twf, hdf, pwf, osf, rnf) > 1, 'binary', NULL),
        if(udi <= 0, 'udi', NULL),
        if(NOT regexp_full_match(product_id, '[LMH][0-9]{5}'), 'product_id', NULL),
        if(product_type != left(product_id, 1), 'prefix', NULL),
        if(count(udi) OVER (PARTITION BY snapshot_id, udi ORDER BY row_id) > 1,
            'repeated_udi', NULL),
        if(count(product_id) OVER (PARTITION BY snapshot_id, product_id ORDER BY row_id) > 1,
            'repeated_product_id', NULL)
    ] AS findings
    FROM source_rows
)
SELECT row_id, snapshot_id, [name FOR name IN findings IF name IS NOT NULL] AS broken_rules
FROM judged WHERE list_count(findings) > 0
