SELECT snapshot_id, count(*) AS row_count,
    count(*) - count(*) FILTER (fold BETWEEN 0 AND 4) AS unassigned_rows,
    sha256(unhex(string_agg(
        if(fold BETWEEN 0 AND 4, printf('%02x00', fold), 'ffff'), '' ORDER BY row_id
    ))) AS fold_plan_sha256
FROM training_rows GROUP BY ALL
