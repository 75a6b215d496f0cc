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
), top_f1 AS (
    SELECT *, tp / (tp + fp) AS precision_rate, tp / (tp + fn) AS recall_rate,
        2 * tp / (2 * tp + fp + fn) AS f1
    FROM curve
    WHERE tp + fn > 0 AND tn + fp > 0
    QUALIFY f1 >= max(f1) OVER (PARTITION BY candidate) - 1e-12
), balanced AS (
    SELECT *, abs(precision_rate - recall_rate) AS gap FROM top_f1
    QUALIFY gap <= min(gap) OVER (PARTITION BY candidate) + 1e-12
), best AS (
    SELECT *, score AS threshold FROM balanced
    QUALIFY score = min(score) OVER (PARTITION BY candidate)
)
SELECT candidate, threshold, tn, fp, fn, tp, precision_rate, recall_rate, f1 FROM best
