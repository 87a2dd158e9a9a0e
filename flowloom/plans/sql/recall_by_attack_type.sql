SELECT run_id, base_model, attack_type, count(*) AS scored_rows, count(*) FILTER (is_right) AS correct_rows,
       correct_rows / scored_rows AS hit_rate,
       count(*) FILTER (NOT is_right AND predicted_category = 'Benign') AS passed_as_benign,
       first(predicted_category ORDER BY alike DESC, predicted_category) FILTER (NOT is_right) AS top_mistake
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, base_model, attack_type, is_right, predicted_category) AS alike
    FROM $scored)
GROUP BY run_id, base_model, attack_type
