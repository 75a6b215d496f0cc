SELECT row_id, snapshot_id, min(row_id) OVER equals AS first_row_id,
    arg_min(snapshot_id, row_id) OVER equals AS first_snapshot_id, count(*) OVER equals AS copies
FROM source_rows
WINDOW equals AS (PARTITION BY
            udi, product_id, product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
)
QUALIFY row_id > first_row_id
