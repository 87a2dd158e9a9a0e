SELECT run_id, model_name, coalesce(scored_rows, 0) AS scored_rows, all_rows - coalesce(scored_rows, 0) AS skipped_rows,
       accuracy, macro_f1, weighted_f1
FROM (SELECT run_id, model_name, count(DISTINCT row_id) AS all_rows FROM predictions GROUP BY ALL)
LEFT JOIN $overall_scores USING (run_id, model_name)
