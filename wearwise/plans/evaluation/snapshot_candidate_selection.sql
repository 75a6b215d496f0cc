WITH tallies AS (
    SELECT snapshot_id, candidate, fold, score,
        sum(machine_failure) AS bad, sum(1 - machine_failure) AS good
    FROM candidate_scores
    WHERE machine_failure IN (0, 1) AND score BETWEEN 0 AND 1 AND fold BETWEEN 0 AND 4
    GROUP BY ALL
), curve AS (
    SELECT *, (sum(bad) OVER above)::BIGINT AS tp, (sum(good) OVER above)::BIGINT AS fp,
        (sum(bad) OVER whole - sum(bad) OVER above)::BIGINT AS fn,
        (sum(good) OVER whole - sum(good) OVER above)::BIGINT AS tn
    FROM tallies
    WINDOW whole AS (PARTITION BY snapshot_id, candidate, fold),
        above AS (PARTITION BY snapshot_id, candidate, fold ORDER BY score DESC)
), per_fold AS (
    SELECT snapshot_id, candidate, fold,
        sum(bad + good)::BIGINT AS row_count, sum(bad)::BIGINT AS failures,
        CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (tp / (tp + fp))) / sum(bad) END AS average_precision,
        CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(good * (tp - bad / 2)) / (sum(bad) * sum(good)) END AS roc_auc
    FROM curve GROUP BY ALL
), means AS (
    SELECT snapshot_id, candidate, list_avg(list(average_precision ORDER BY fold)) AS mean_ap
    FROM per_fold GROUP BY ALL HAVING count(average_precision) = 5
)
SELECT snapshot_id, max(mean_ap) FILTER (candidate = 'dummy') AS dummy_ap,
    max(mean_ap) FILTER (candidate = 'logistic_regression') AS logistic_ap,
    max(mean_ap) FILTER (candidate = 'random_forest') AS forest_ap,
    CASE WHEN dummy_ap IS NULL OR logistic_ap IS NULL OR forest_ap IS NULL THEN 'incomplete'
        WHEN forest_ap - logistic_ap > 1e-12
            THEN if(forest_ap > dummy_ap, 'random_forest', 'gate_closed')
        ELSE if(logistic_ap > dummy_ap, 'logistic_regression', 'gate_closed') END AS outcome
FROM (SELECT DISTINCT snapshot_id FROM candidate_scores) LEFT JOIN means USING (snapshot_id)
GROUP BY snapshot_id
