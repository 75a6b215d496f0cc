WITH tallies AS (
    SELECT candidate, score,
        sum(machine_failure) AS bad, sum(1 - machine_failure) AS good
    FROM candidate_scores
    WHERE machine_failure IN (0, 1) AND score BETWEEN 0 AND 1
    GROUP BY ALL
), curve AS (
    SELECT *, (sum(bad) OVER above)::BIGINT AS tp, (sum(good) OVER above)::BIGINT AS fp,
        (sum(bad) OVER whole - sum(bad) OVER above)::BIGINT AS fn,
        (sum(good) OVER whole - sum(good) OVER above)::BIGINT AS tn
    FROM tallies
    WINDOW whole AS (PARTITION BY candidate),
        above AS (PARTITION BY candidate ORDER BY score DESC)
)
SELECT candidate, sum(bad + good)::BIGINT AS row_count, sum(bad)::BIGINT AS failures,
    count(*) AS distinct_scores,
    CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (tp / (tp + fp))) / sum(bad) END AS average_precision,
    CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(good * (tp - bad / 2)) / (sum(bad) * sum(good)) END AS roc_auc
FROM curve GROUP BY ALL
