SELECT row_id, snapshot_id, machine_failure, greatest(twf, hdf, pwf, osf, rnf) AS derived_failure,
    list_where(
        ['twf', 'hdf', 'pwf', 'osf', 'rnf'],
        [coalesce(flag = 1, false) FOR flag IN [twf, hdf, pwf, osf, rnf]]
    ) AS active_modes
FROM source_rows WHERE machine_failure != derived_failure
