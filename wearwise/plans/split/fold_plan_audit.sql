WITH sizes AS (
    SELECT snapshot_id, count(*) AS row_count,
        count(*) - count(*) FILTER (fold BETWEEN 0 AND 4) AS unassigned_rows,
        count(*) - count(*) FILTER (machine_failure IN (0, 1)) AS bad_labels
    FROM training_rows GROUP BY ALL
), per_fold AS (
    SELECT snapshot_id, row_count, unassigned_rows, bad_labels, fold,
        count(*) FILTER (machine_failure = 0) AS good, count(*) FILTER (machine_failure = 1) AS bad
    FROM (SELECT *, unnest(range(5)) AS fold FROM sizes)
    LEFT JOIN training_rows USING (snapshot_id, fold)
    GROUP BY ALL
)
SELECT snapshot_id, row_count, unassigned_rows, bad_labels,
    least(sum(good), sum(bad))::BIGINT AS smallest_class,
    (count(*) FILTER (good = 0 OR bad = 0))::INT AS incomplete_folds,
    greatest(max(good) - min(good), max(bad) - min(bad)) AS class_spread,
    unassigned_rows = 0 AND bad_labels = 0 AND incomplete_folds = 0 AS plan_ok,
    class_spread <= 1 AS stratified
FROM per_fold GROUP BY snapshot_id, row_count, unassigned_rows, bad_labels
