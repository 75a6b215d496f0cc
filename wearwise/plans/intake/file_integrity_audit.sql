WITH pins AS (
    SELECT snapshot_id, unnest(['archive', 'csv']) AS kind,
        unnest([archive_filename, csv_filename]) AS file_name,
        unnest([archive_size_bytes, csv_size_bytes]) AS size,
        unnest([archive_sha256, csv_sha256]) AS digest
    FROM snapshots WHERE load_stage = 'delivered'
)
SELECT snapshot_id, file_name, coalesce(kind, 'none') AS pin_kind,
    CASE WHEN file_bytes IS NULL THEN 'missing'
        WHEN kind IS NULL AND file_name != 'download_metadata.json' THEN 'unpinned'
        WHEN octet_length(file_bytes) != size THEN 'size'
        WHEN sha256(file_bytes) != digest THEN 'hash' END AS problem,
    octet_length(file_bytes) AS actual_size_bytes, sha256(file_bytes) AS actual_sha256
FROM pins FULL JOIN snapshot_files USING (snapshot_id, file_name)
WHERE problem IS NOT NULL
