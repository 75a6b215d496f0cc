WITH ordered AS (
    SELECT *, first_value(if(gate_passed AND confirmed, run_id, NULL) IGNORE NULLS) OVER (
        PARTITION BY holdout_sha256 ORDER BY requested_at, attempt_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_grant
    FROM (SELECT DISTINCT * FROM evaluation_attempts)
), found AS (
    SELECT ordered.*, entry.holdout_sha256 IS NOT NULL AS is_listed,
        is_listed OR earlier_grant IS NOT NULL AS has_entry,
        if(is_listed, entry.run_id, earlier_grant) AS holder,
        NOT is_listed OR access_status = 'holdout_evaluation_complete' AS is_complete
    FROM ordered LEFT JOIN holdout_ledger AS entry USING (holdout_sha256)
)
SELECT attempt_id, holdout_sha256,
    CASE WHEN gate_passed IS NOT TRUE THEN 'gate_closed'
        WHEN has_entry AND holder IS DISTINCT FROM run_id THEN 'refused'
        WHEN has_entry THEN if(is_complete, 'reused', 'blocked')
        ELSE if(confirmed, 'granted', 'unconfirmed') END AS decision,
    if(decision = 'granted', run_id, holder) AS owner_run_id
FROM found
