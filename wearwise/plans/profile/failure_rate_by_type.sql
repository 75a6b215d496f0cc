WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), counted AS (
    SELECT product_type, display_order, count(row_id) AS row_count,
        count(*) FILTER (machine_failure = 1) AS failures, 1.96::DOUBLE AS z
    FROM (VALUES ('L', 1), ('M', 2), ('H', 3)) AS kinds(product_type, display_order)
    LEFT JOIN usable USING (product_type)
    GROUP BY ALL
)
SELECT * EXCLUDE z, failures / nullif(row_count, 0) AS failure_rate,
    CASE WHEN row_count = 0 THEN 0 WHEN failures = 0 THEN 0
        ELSE (failures / row_count + z * z / (2 * row_count)
        - z * sqrt(failures / row_count * (1 - failures / row_count) / row_count
            + z * z / (4 * row_count * row_count))) / (1 + z * z / row_count) END AS wilson_low,
    CASE WHEN row_count = 0 THEN 0 WHEN failures = row_count THEN 1
        ELSE (failures / row_count + z * z / (2 * row_count)
        + z * sqrt(failures / row_count * (1 - failures / row_count) / row_count
            + z * z / (4 * row_count * row_count))) / (1 + z * z / row_count) END AS wilson_high,
    row_count > 0 AND row_number() OVER (ORDER BY failure_rate DESC NULLS LAST, display_order) = 1
        AS is_highest
FROM counted
