WITH usable AS (
    SELECT * FROM training_rows
    WHERE product_type IN ('L', 'M', 'H') AND machine_failure IN (0, 1)
        AND air_temperature_k BETWEEN 295 AND 305 AND process_temperature_k BETWEEN 305 AND 315
        AND rotational_speed_rpm BETWEEN 1000 AND 3000 AND torque_nm BETWEEN 0 AND 80
        AND tool_wear_min BETWEEN 0 AND 260
), points AS (
    SELECT unnest(['temperatures', 'speed_torque']) AS plane,
        unnest([air_temperature_k, rotational_speed_rpm]) AS x,
        unnest([process_temperature_k, torque_nm]) AS y
    FROM usable WHERE machine_failure = 0
), grids AS (
    SELECT plane, min(x) AS x0, coalesce(nullif((max(x) - min(x)) / 34, 0), 1) AS sx,
        min(y) AS y0, coalesce(nullif((max(y) - min(y)) / 19, 0), 1) AS sy
    FROM points GROUP BY ALL
), scaled AS (
    SELECT *, (x - x0) / sx AS u, (y - y0) / sy AS v FROM points JOIN grids USING (plane)
), centres AS (
    SELECT *, round_even(u, 0) AS u1, round_even(v, 0) AS v1,
        floor(u) + 0.5 AS u2, floor(v) + 0.5 AS v2
    FROM scaled
), nearest AS (
    SELECT *,
        if((u - u1) * (u - u1) + 3 * ((v - v1) * (v - v1))
            < (u - u2) * (u - u2) + 3 * ((v - v2) * (v - v2)), 1, 2) AS lattice,
        if(lattice = 1, u1, u2) AS cu, if(lattice = 1, v1, v2) AS cv
    FROM centres
)
SELECT plane, lattice, floor(cu)::INT AS cell_x, floor(cv)::INT AS cell_y,
    x0 + cu * sx AS center_x, y0 + cv * sy AS center_y, count(*) AS row_count
FROM nearest GROUP BY ALL
