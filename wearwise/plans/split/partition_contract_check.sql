WITH stacked AS (
    SELECT *, 'training' AS split_name FROM training_rows
    UNION ALL BY NAME SELECT *, 'holdout' AS split_name FROM holdout_rows
), counted AS (
    SELECT split_name,
        7 * count(row_id) - count(product_type) - sum(len([x FOR x IN [
            air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, machine_failure] IF NOT isnan(x)])) AS missing_cells,
        count(*) FILTER (regexp_full_match(product_type, '[\s\v\x{85}\p{Z}]*')) AS blank_strings,
        sum(len([x FOR x IN [air_temperature_k, process_temperature_k, torque_nm]
            IF isinf(x)])) AS infinite_values,
        count(DISTINCT product_type) FILTER (product_type NOT IN ('L', 'M', 'H'))
            + 3 - count(DISTINCT product_type) FILTER (product_type IN ('L', 'M', 'H')) AS type_set,
        count(*) FILTER (machine_failure NOT IN (0, 1)) AS non_binary,
        2 - count(DISTINCT machine_failure) FILTER (machine_failure IN (0, 1)) AS both_classes,
        sum(len([m FOR m IN [
            [air_temperature_k, 295, 305], [process_temperature_k, 305, 315],
            [rotational_speed_rpm, 1000, 3000], [torque_nm, 0, 80], [tool_wear_min, 0, 260]
        ] IF NOT isnan(m[1]) AND m[1] NOT BETWEEN m[2] AND m[3]])) AS out_of_range,
        count(*) - count(DISTINCT row(product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min)) AS duplicate_feature_rows
    FROM unnest(['training', 'holdout']) AS names(split_name) LEFT JOIN stacked USING (split_name)
    GROUP BY split_name
)
SELECT split_name, rule_name, found::BIGINT AS findings,
    found = 0 OR rule_name = 'duplicate_feature_rows' AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE split_name) INTO NAME rule_name VALUE found)
