WITH named AS (SELECT *, split_part(model_name, ' (', 1) AS base_model FROM model_results WHERE isfinite(macro_f1)),
folds AS (
    SELECT experiment_id, base_model, count(*) AS fold_rows, avg(macro_f1) AS cv_mean,
           stddev_samp(macro_f1) AS cv_std, min(macro_f1) AS cv_worst
    FROM named
    WHERE contains(model_name, 'CV')
    GROUP BY ALL
), singles AS (
    SELECT experiment_id, base_model, avg(macro_f1) AS single_f1 FROM named
    WHERE model_name = base_model || ' (Single)' GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY experiment_id ORDER BY round(cv_mean, 9) DESC, base_model))::INT AS rank_no
FROM folds LEFT JOIN singles USING (experiment_id, base_model)
