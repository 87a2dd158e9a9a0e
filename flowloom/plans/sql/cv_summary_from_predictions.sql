WITH report AS (SELECT *, split_part(model_name, ' (', 1) AS base_model FROM $class_report
    WHERE contains(model_name, 'CV'))
SELECT run_id, base_model, category, count(*)::INT AS folds,
       avg(coalesce(class_precision, 0)) AS precision_mean, stddev_samp(coalesce(class_precision, 0)) AS precision_std,
       avg(coalesce(class_recall, 0)) AS recall_mean, stddev_samp(coalesce(class_recall, 0)) AS recall_std,
       avg(coalesce(class_f1, 0)) AS f1_mean, stddev_samp(coalesce(class_f1, 0)) AS f1_std
FROM (SELECT DISTINCT run_id, base_model, model_name FROM report)
JOIN (SELECT DISTINCT run_id, base_model, category FROM report) USING (run_id, base_model)
LEFT JOIN report USING (run_id, base_model, model_name, category)
GROUP BY run_id, base_model, category
