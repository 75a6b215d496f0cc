SELECT snapshot_id, column_name, id_value,
    count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT row_id, snapshot_id, udi::VARCHAR AS udi, product_id FROM source_rows)
UNPIVOT (id_value FOR column_name IN (udi, product_id))
GROUP BY ALL HAVING count(*) > 1
