WITH declared AS (
    SELECT 'product_type' AS column_name, unnest(['L', 'M', 'H']) AS cell_value
    UNION ALL
    SELECT name, unnest(['0', '1'])
    FROM unnest(['machine_failure', 'twf', 'hdf', 'pwf', 'osf', 'rnf']) AS flags(name)
), seen AS (
    SELECT column_name, cell_value, count(*) AS n
    FROM (
        SELECT COLUMNS(['product_type', 'machine_failure', 'twf', 'hdf', 'pwf', 'osf', 'rnf'])::VARCHAR
        FROM source_rows
    ) UNPIVOT (cell_value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, cell_value, coalesce(n, 0) AS row_count,
    CASE WHEN declared.column_name IS NULL THEN 'unexpected'
        WHEN n IS NULL AND column_name IN ('product_type', 'machine_failure') THEN 'absent'
        ELSE 'ok' END AS finding
FROM declared FULL JOIN seen USING (column_name, cell_value)
