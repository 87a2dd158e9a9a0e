WITH ranked AS (
    -- Shifting and scaling change no correlation, but keep the sums precise and finite.
    SELECT flow_id, feature,
           (finite - quantile_disc(finite, 0.5) OVER (PARTITION BY feature))
               / greatest(max(abs(finite)) OVER (PARTITION BY feature) / 1e100, 1) AS value,
           rank() OVER (PARTITION BY feature ORDER BY finite)
               + (count(*) OVER (PARTITION BY feature, finite) - 1) / 2 AS mean_rank
    FROM $flow_cells
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, regr_count(a.value, b.value)::BIGINT AS pair_rows,
           min(a.value) FILTER (b.value NOTNULL) < max(a.value) FILTER (b.value NOTNULL)
               AND min(b.value) FILTER (a.value NOTNULL) < max(b.value) FILTER (a.value NOTNULL) AS both_vary,
           corr(a.value, b.value) AS of_values,
           corr(a.mean_rank, b.mean_rank) FILTER (a.value NOTNULL AND b.value NOTNULL) AS of_ranks
    FROM ranked a JOIN ranked b ON a.flow_id = b.flow_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, pair_rows,
       CASE WHEN both_vary THEN of_values END AS linear_corr, CASE WHEN both_vary THEN of_ranks END AS rank_corr
FROM pairs
