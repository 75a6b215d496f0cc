WITH judged AS (
    SELECT row_id,
        CASE WHEN p_no_failure IS NULL OR p_failure IS NULL THEN 'missing'
            WHEN NOT (isfinite(p_no_failure) AND isfinite(p_failure)) THEN 'not_finite'
            WHEN p_no_failure NOT BETWEEN 0 AND 1 OR p_failure NOT BETWEEN 0 AND 1
                THEN 'out_of_range'
            WHEN abs(p_no_failure + p_failure - 1) > 1e-12 THEN 'bad_sum' END AS problem
    FROM holdout_scores
)
SELECT row_id, problem, count(*) AS row_count FROM judged WHERE problem IS NOT NULL GROUP BY ALL
