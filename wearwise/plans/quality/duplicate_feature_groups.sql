SELECT min(row_id) AS first_row_id, product_type, air_temperature_k, process_temperature_k,
    rotational_speed_rpm, torque_nm, tool_wear_min,
    count(*) AS row_count, count(DISTINCT snapshot_id) AS snapshot_count,
    count(*) FILTER (machine_failure = 1) AS failures,
    count(*) FILTER (machine_failure = 0) AS non_failures
FROM source_rows GROUP BY ALL HAVING count(*) > 1
