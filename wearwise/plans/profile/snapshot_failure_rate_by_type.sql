WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), slots AS (
    SELECT snapshot_id, unnest(['L', 'M', 'H']) AS product_type, unnest([1, 2, 3]) AS display_order
    FROM (SELECT DISTINCT snapshot_id FROM usable)
), counts AS (
    SELECT snapshot_id, product_type, display_order, count(row_id) AS n,
        count(*) FILTER (machine_failure = 1) AS k, avg(machine_failure) AS p, 1.96::DOUBLE AS z
    FROM slots LEFT JOIN usable USING (snapshot_id, product_type)
    GROUP BY snapshot_id, product_type, display_order
), intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM counts
)
SELECT snapshot_id, product_type, display_order, n AS row_count, k AS failures, p AS failure_rate,
    if(k = 0, 0, centre - reach) AS wilson_low,
    CASE WHEN n = 0 THEN 0 WHEN k = n THEN 1 ELSE centre + reach END AS wilson_high,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY p DESC NULLS LAST, display_order) = 1
        AS is_highest
FROM intervals
