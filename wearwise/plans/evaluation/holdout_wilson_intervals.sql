WITH pairs AS (
    SELECT snapshot_id, machine_failure, p_failure AS score
    FROM holdout_scores JOIN holdout_rows USING (row_id)
    WHERE machine_failure IN (0, 1) AND p_failure BETWEEN 0 AND 1
), confusion AS (
    SELECT snapshot_id,
        count(*) FILTER (machine_failure = 0 AND score < 0.5) AS tn,
        count(*) FILTER (machine_failure = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (machine_failure = 1 AND score < 0.5) AS fn,
        count(*) FILTER (machine_failure = 1 AND score >= 0.5) AS tp
    FROM pairs GROUP BY ALL
), counted AS (
    SELECT snapshot_id, unnest(['precision', 'recall']) AS metric, tp AS successes,
        unnest([tp + fp, tp + fn]) AS trials, 1.959963984540054::DOUBLE AS z
    FROM confusion
)
SELECT * EXCLUDE z, successes / nullif(trials, 0) AS rate,
    CASE WHEN trials = 0 THEN NULL WHEN successes = 0 THEN 0
        ELSE (successes / trials + z * z / (2 * trials)
        - z * sqrt(successes / trials * (1 - successes / trials) / trials
            + z * z / (4 * trials * trials))) / (1 + z * z / trials) END AS wilson_low,
    CASE WHEN trials = 0 THEN NULL WHEN successes = trials THEN 1
        ELSE (successes / trials + z * z / (2 * trials)
        + z * sqrt(successes / trials * (1 - successes / trials) / trials
            + z * z / (4 * trials * trials))) / (1 + z * z / trials) END AS wilson_high
FROM counted
