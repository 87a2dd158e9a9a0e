WITH labels AS (SELECT run_id, model_name, category, true_rows FROM $class_report),
found AS (SELECT run_id, model_name, true_category, predicted_category, count(*) AS found_rows
    FROM $scored GROUP BY ALL)
SELECT run_id, model_name, true_category, predicted_category, coalesce(found_rows, 0) AS row_count,
       coalesce(found_rows / true_rows, 0) AS share_of_true
FROM (SELECT run_id, model_name, category AS true_category, true_rows FROM labels)
JOIN (SELECT run_id, model_name, category AS predicted_category FROM labels) USING (run_id, model_name)
LEFT JOIN found USING (run_id, model_name, true_category, predicted_category)
