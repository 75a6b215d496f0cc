WITH names AS (
    SELECT column_name, column_type FROM (DESCRIBE source_rows)
    WHERE column_name NOT IN ('row_id', 'snapshot_id')
), cells AS (
    FROM (SELECT snapshot_id, COLUMNS(* EXCLUDE (row_id, snapshot_id))::VARCHAR FROM source_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE snapshot_id)))
), judged AS (
    SELECT column_name, snapshot_id,
        CASE WHEN cell IS NULL THEN 'null'
            WHEN column_type = 'DOUBLE' AND cell IN ('nan', '-nan') THEN 'nan'
            WHEN column_type = 'DOUBLE' AND cell IN ('inf', '-inf') THEN 'infinite'
            WHEN regexp_full_match(cell, '[\s\v\x{85}\p{Z}]*') THEN 'blank' END AS fault
    FROM names LEFT JOIN cells USING (column_name)
)
SELECT column_name, count(snapshot_id) AS row_count,
    count(snapshot_id) FILTER (fault = 'null') AS null_cells,
    count(*) FILTER (fault = 'nan') AS nan_cells,
    count(*) FILTER (fault = 'infinite') AS infinite_cells,
    count(*) FILTER (fault = 'blank') AS blank_cells,
    count(DISTINCT snapshot_id) FILTER (fault IS NOT NULL) AS affected_snapshots
FROM judged GROUP BY ALL
