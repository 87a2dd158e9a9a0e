SELECT run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_rows,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       (only_a_right - only_b_right) / shared_rows AS accuracy_delta
FROM $scored a JOIN $scored b USING (run_id, row_id)
WHERE a.model_name < b.model_name
GROUP BY run_id, model_a, model_b
