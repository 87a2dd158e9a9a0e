SELECT run_id, model_name, category,
       count(*) FILTER (true_category = category) AS true_rows,
       count(*) FILTER (predicted_category = category) AS predicted_rows,
       count(*) FILTER (is_right) AS correct_rows,
       coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
       coalesce(correct_rows / nullif(true_rows, 0), 0) AS class_recall,
       2 * correct_rows / (true_rows + predicted_rows) AS class_f1
FROM (SELECT *, unnest(list_distinct([true_category, predicted_category])) AS category FROM $scored)
GROUP BY run_id, model_name, category
