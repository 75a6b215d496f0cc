WITH tallies AS (
    SELECT candidate, fold, score,
        sum(machine_failure) AS bad, sum(1 - machine_failure) AS good
    FROM candidate_scores
    WHERE machine_failure IN (0, 1) AND score BETWEEN 0 AND 1 AND fold BETWEEN 0 AND 4
    GROUP BY ALL
), curve AS (
    SELECT *, (sum(bad) OVER above)::BIGINT AS tp, (sum(good) OVER above)::BIGINT AS fp,
        (sum(bad) OVER whole - sum(bad) OVER above)::BIGINT AS fn,
        (sum(good) OVER whole - sum(good) OVER above)::BIGINT AS tn
    FROM tallies
    WINDOW whole AS (PARTITION BY candidate, fold),
        above AS (PARTITION BY candidate, fold ORDER BY score DESC)
), per_fold AS (
    SELECT candidate, fold,
        sum(bad + good)::BIGINT AS row_count, sum(bad)::BIGINT AS failures,
        CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (tp / (tp + fp))) / sum(bad) END AS average_precision,
        CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(good * (tp - bad / 2)) / (sum(bad) * sum(good)) END AS roc_auc
    FROM curve GROUP BY ALL
), means AS (
    SELECT candidate, avg(average_precision ORDER BY fold) AS mean_ap,
        stddev_pop(average_precision) AS std_ap, avg(roc_auc) AS mean_roc_auc
    FROM per_fold GROUP BY ALL HAVING count(average_precision) = 5
), compared AS (
    SELECT *, max(mean_ap) FILTER (candidate = 'dummy') OVER () AS dummy,
        max(mean_ap) FILTER (candidate = 'random_forest') OVER ()
            - max(mean_ap) FILTER (candidate = 'logistic_regression') OVER () AS forest_lead
    FROM unnest(['dummy', 'logistic_regression', 'random_forest']) AS names(candidate)
    LEFT JOIN means USING (candidate)
)
SELECT candidate, mean_ap, std_ap, mean_roc_auc, coalesce(
    forest_lead IS NOT NULL AND mean_ap > dummy
        AND candidate = if(forest_lead > 1e-12, 'random_forest', 'logistic_regression'),
    false
) AS selected
FROM compared
