WITH pairs AS (
    SELECT snapshot_id, machine_failure, p_failure AS score
    FROM holdout_scores JOIN holdout_rows USING (row_id)
    WHERE machine_failure IN (0, 1) AND p_failure BETWEEN 0 AND 1
), curve AS (
    SELECT *, sum(bad) OVER above AS tp, sum(good) OVER above AS fp
    FROM (
        SELECT score, sum(machine_failure) AS bad, sum(1 - machine_failure) AS good
        FROM pairs GROUP BY ALL
    )
    WINDOW above AS (ORDER BY score DESC)
), ranking AS (
    SELECT CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (tp / (tp + fp))) / sum(bad) END AS average_precision,
        CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(good * (tp - bad / 2)) / (sum(bad) * sum(good)) END AS roc_auc
    FROM curve
), confusion AS (
    SELECT count(*) AS row_count,
        count(*) FILTER (machine_failure = 0 AND score < 0.5) AS tn,
        count(*) FILTER (machine_failure = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (machine_failure = 1 AND score < 0.5) AS fn,
        count(*) FILTER (machine_failure = 1 AND score >= 0.5) AS tp
    FROM pairs
)
SELECT confusion.*, fp + tp AS predicted_positive,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_rate, if(tp = 0, 0, tp / (tp + fn)) AS recall_rate,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    if(row_count = 0, 0, (tp + tn) / row_count) AS accuracy,
    if(row_count = 0, 0, (tp + fn) / row_count) AS prevalence,
    greatest(prevalence, 1 - prevalence) AS majority_accuracy, ranking.*
FROM confusion POSITIONAL JOIN ranking
