WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), folds AS (
    SELECT fold, count(*) AS row_count, sum(machine_failure)::BIGINT AS failures
    FROM usable WHERE fold BETWEEN 0 AND 4 GROUP BY ALL
), scored AS (
    SELECT *,
        (sum(failures) OVER () - failures) / nullif(sum(row_count) OVER () - row_count, 0) AS score,
        score IS NOT NULL AND failures NOT IN (0, row_count) AS is_defined
    FROM folds
)
SELECT * EXCLUDE is_defined, if(is_defined, failures / row_count, NULL) AS average_precision,
    if(is_defined, 0.5::DOUBLE, NULL) AS roc_auc
FROM scored
