WITH counted AS (
    SELECT snapshot_id, count(*) AS n,
        sum(14 - list_count([product_id, product_type]) - len([x FOR x IN [
            udi, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf] IF NOT isnan(x)])) AS missing_cells,
        count(*) - count(DISTINCT row(
            udi, product_id, product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
        )) AS duplicate_rows,
        sum(len([s FOR s IN [product_id, product_type]
            IF regexp_full_match(s, '[\s\v\x{85}\p{Z}]*')])) AS blank_strings,
        sum(len([x FOR x IN [air_temperature_k, process_temperature_k, torque_nm]
            IF isinf(x)])) AS infinite_values,
        count(DISTINCT product_type) FILTER (product_type NOT IN ('L', 'M', 'H'))
            + 3 - count(DISTINCT product_type) FILTER (product_type IN ('L', 'M', 'H')) AS type_set,
        sum(len([x FOR x IN [machine_failure, twf, hdf, pwf, osf, rnf]
            IF x NOT IN (0, 1)])) AS non_binary,
        2 - count(DISTINCT machine_failure) FILTER (machine_failure IN (0, 1)) AS both_classes,
        sum(len([m FOR m IN [
            [air_temperature_k, 295, 305], [process_temperature_k, 305, 315],
            [rotational_speed_rpm, 1000, 3000], [torque_nm, 0, 80], [tool_wear_min, 0, 260]
        ] IF NOT isnan(m[1]) AND m[1] NOT BETWEEN m[2] AND m[3]])) AS out_of_range,
        count(udi) - count(DISTINCT udi) AS udi_repeats,
        count(product_id) - count(DISTINCT product_id) AS product_id_repeats,
        count(*) FILTER (udi <= 0) AS udi_not_positive,
        count(*) - count(*) FILTER (regexp_full_match(product_id, '[LMH][0-9]{5}'))
            AS product_id_format,
        count(*) FILTER (product_type != left(product_id, 1)) AS type_prefix
    FROM source_rows GROUP BY ALL
), sized AS (
    SELECT snapshot_id, counted.* EXCLUDE (snapshot_id, n),
        abs(coalesce(n, 0) - expected_rows) AS row_count
    FROM counted FULL JOIN snapshots USING (snapshot_id)
    WHERE n > 0 OR load_stage = 'loaded'
)
SELECT snapshot_id, rule_name, found::BIGINT AS violations
FROM (UNPIVOT sized ON COLUMNS(* EXCLUDE snapshot_id) INTO NAME rule_name VALUE found)
WHERE found > 0
