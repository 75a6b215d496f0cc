SELECT snapshot_id, count(*) AS row_count,
    sum(14 - list_count([product_id, product_type]) - len([x FOR x IN [
            udi, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf] IF NOT isnan(x)])
    )::BIGINT AS missing_cells,
    count(*) - count(DISTINCT row(
            udi, product_id, product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
    )) AS duplicate_rows,
    count(*) - count(DISTINCT row(product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min)) AS duplicate_feature_rows,
    count(*) FILTER (product_type = 'L') AS type_l,
    count(*) FILTER (product_type = 'M') AS type_m,
    count(*) FILTER (product_type = 'H') AS type_h,
    count(*) FILTER (machine_failure = 0) AS non_failures,
    count(*) FILTER (machine_failure = 1) AS failures,
    count(*) FILTER (machine_failure != greatest(twf, hdf, pwf, osf, rnf)) AS mode_disagreements
FROM source_rows GROUP BY snapshot_id
