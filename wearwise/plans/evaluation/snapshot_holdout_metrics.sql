WITH pairs AS (
    SELECT snapshot_id, machine_failure AS failed, p_failure AS score
    FROM holdout_scores JOIN holdout_rows USING (row_id)
    WHERE p_failure BETWEEN 0 AND 1 AND machine_failure IN (0, 1)
), placed AS (
    SELECT *,
        avg(failed) OVER (PARTITION BY snapshot_id ORDER BY score DESC) AS precision_here,
        sum(1 - failed) OVER (PARTITION BY snapshot_id ORDER BY score)
            - sum(1 - failed) OVER (PARTITION BY snapshot_id, score) / 2 AS beaten
    FROM pairs
), counts AS (
    SELECT snapshot_id, count(*) AS row_count,
        count(*) FILTER (failed = 0 AND score < 0.5) AS tn,
        count(*) FILTER (failed = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (failed = 1 AND score < 0.5) AS fn,
        count(*) FILTER (failed = 1 AND score >= 0.5) AS tp,
        if(tn + fp > 0, avg(precision_here) FILTER (failed = 1), NULL) AS average_precision,
        avg(beaten) FILTER (failed = 1) / nullif(tn + fp, 0) AS roc_auc
    FROM placed
    GROUP BY snapshot_id
)
SELECT *, fp + tp AS predicted_positive,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_rate,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_rate,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp + tn) / row_count AS accuracy,
    (tp + fn) / row_count AS prevalence,
    greatest(prevalence, 1 - prevalence) AS majority_accuracy
FROM counts
