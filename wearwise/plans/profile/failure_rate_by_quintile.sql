WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), measured AS (
    SELECT row_id, snapshot_id, machine_failure, fold, unnest(range(5)) AS place,
        unnest(['air_temperature_k', 'process_temperature_k', 'rotational_speed_rpm',
            'torque_nm', 'tool_wear_min']) AS feature,
        unnest([air_temperature_k, process_temperature_k, rotational_speed_rpm,
            torque_nm, tool_wear_min]) AS x
    FROM usable
), sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last FROM measured GROUP BY ALL
), cut AS (
    SELECT feature, list_sort(list_distinct([
        xs[k * last // 5 + 1]
            + (xs[(k * last + 4) // 5 + 1] - xs[k * last // 5 + 1]) * (k * last % 5 / 5)
        FOR k IN range(6)
    ])) AS edges
    FROM sorted
), binned AS (
    SELECT *, greatest(1, len([edge FOR edge IN edges IF edge < x]))::INT AS quintile
    FROM measured JOIN cut USING (feature)
), counted AS (
    SELECT feature, quintile, edges[quintile] AS lower_bound,
        coalesce(edges[quintile + 1], edges[1]) AS upper_bound, quintile = 1 AS lower_inclusive,
        count(*) AS row_count, sum(machine_failure)::BIGINT AS failures, 1.96::DOUBLE AS z
    FROM binned GROUP BY feature, quintile, edges
)
SELECT * EXCLUDE z, failures / row_count AS failure_rate,
    CASE WHEN row_count = 0 THEN 0 WHEN failures = 0 THEN 0
        ELSE (failures / row_count + z * z / (2 * row_count)
        - z * sqrt(failures / row_count * (1 - failures / row_count) / row_count
            + z * z / (4 * row_count * row_count))) / (1 + z * z / row_count) END AS wilson_low,
    CASE WHEN row_count = 0 THEN 0 WHEN failures = row_count THEN 1
        ELSE (failures / row_count + z * z / (2 * row_count)
        + z * sqrt(failures / row_count * (1 - failures / row_count) / row_count
            + z * z / (4 * row_count * row_count))) / (1 + z * z / row_count) END AS wilson_high,
    greatest(0.1, ceil(max(wilson_high) OVER () * 1.08 * 50) / 50) AS axis_ceiling
FROM counted
