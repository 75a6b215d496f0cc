WITH stacked AS (
    SELECT *, 'source' AS side FROM source_rows
    UNION ALL BY NAME SELECT *, 'training' AS side FROM training_rows
    UNION ALL BY NAME SELECT *, 'holdout' AS side FROM holdout_rows
), per_row AS (
    SELECT row_id, bool_or(side = 'source') AS in_source, bool_or(side = 'training') AS in_training,
        bool_or(side = 'holdout') AS in_holdout,
        count(DISTINCT row(snapshot_id, product_type, air_temperature_k, process_temperature_k,
            rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure)) AS versions
    FROM stacked GROUP BY ALL
)
SELECT * EXCLUDE versions,
    CASE WHEN NOT in_source THEN 'unknown' WHEN in_training AND in_holdout THEN 'overlap'
        WHEN NOT in_training AND NOT in_holdout THEN 'uncovered'
        WHEN versions > 1 THEN 'altered' END AS problem
FROM per_row WHERE problem IS NOT NULL
