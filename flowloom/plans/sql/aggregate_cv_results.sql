WITH figures AS (
    SELECT experiment_id, split_part(model_name, ' (', 1) AS base_model, split_part(figure, '_', 1) AS prefix,
           split_part(figure, '_', 2) AS metric, CASE WHEN isfinite(value) THEN value END AS value
    FROM model_results UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE (experiment_id, model_name))))
    WHERE contains(model_name, 'CV')
), lines AS (
    SELECT experiment_id, ['SGD', 'RF', 'LSTM'][place // 6 + 1] AS base_model,
           ['Benign', 'Spoofing', 'Recon', 'MQTT', 'DoS', 'DDoS'][place % 6 + 1] AS category,
           lower(category) AS prefix, (place + 1)::INT AS line_no
    FROM (SELECT experiment_id, unnest(range(18)) AS place FROM (SELECT DISTINCT experiment_id FROM model_results))
), summary AS (
    SELECT experiment_id, base_model, category, line_no, count(*) FILTER (metric = 'f1') AS fold_rows,
           avg(value) FILTER (metric = 'precision') AS precision_mean,
           stddev_samp(value) FILTER (metric = 'precision') AS precision_std,
           avg(value) FILTER (metric = 'recall') AS recall_mean,
           stddev_samp(value) FILTER (metric = 'recall') AS recall_std,
           avg(value) FILTER (metric = 'f1') AS f1_mean, stddev_samp(value) FILTER (metric = 'f1') AS f1_std
    FROM lines LEFT JOIN figures USING (experiment_id, base_model, prefix)
    GROUP BY ALL
)
SELECT *, printf('| %s | %s | %.4f ± %.4f | %.4f ± %.4f | %.4f ± %.4f |', base_model,
                 CASE WHEN category IN ('Spoofing', 'Recon') THEN '**' || category || '**' ELSE category END,
                 coalesce(precision_mean, 'nan'), coalesce(precision_std, 'nan'), coalesce(recall_mean, 'nan'),
                 coalesce(recall_std, 'nan'), coalesce(f1_mean, 'nan'), coalesce(f1_std, 'nan')) AS report_line
FROM summary
