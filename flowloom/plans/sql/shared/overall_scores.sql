SELECT run_id, model_name, sum(true_rows)::BIGINT AS scored_rows, sum(correct_rows) / sum(true_rows) AS accuracy,
       avg(class_f1) AS macro_f1, sum(class_f1 * true_rows) / sum(true_rows) AS weighted_f1
FROM $class_report
GROUP BY run_id, model_name
