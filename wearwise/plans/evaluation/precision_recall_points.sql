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
SELECT candidate, score AS threshold, tp, fp, tp / (tp + fp) AS precision_rate,
    if(tp = 0, 0, tp / (tp + fn)) AS recall_rate,
    if(tp = 0, 0, 2 * precision_rate * recall_rate / (precision_rate + recall_rate)) AS f1
FROM curve
