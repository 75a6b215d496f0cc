WITH due AS (
    SELECT row_id, fold, machine_failure,
        unnest(['dummy', 'logistic_regression', 'random_forest']) AS candidate
    FROM training_rows
), logged AS (
    SELECT row_id, candidate, count(*) AS n, first(fold) AS fold,
        first(machine_failure) AS machine_failure
    FROM candidate_scores WHERE candidate IN ('dummy', 'logistic_regression', 'random_forest')
    GROUP BY ALL
)
SELECT row_id, candidate, coalesce(n, 0) AS score_rows,
    CASE WHEN n IS NULL THEN 'unscored' WHEN due.row_id IS NULL THEN 'unknown_row'
        WHEN n > 1 THEN 'repeated'
        WHEN due.fold IS DISTINCT FROM logged.fold THEN 'fold_differs'
        WHEN due.machine_failure IS DISTINCT FROM logged.machine_failure THEN 'label_differs'
    END AS problem
FROM due FULL JOIN logged USING (row_id, candidate)
WHERE problem IS NOT NULL
