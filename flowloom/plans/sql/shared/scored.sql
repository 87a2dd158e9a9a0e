-- Predictions without repeats and without missing labels or answers.
SELECT DISTINCT *, split_part(model_name, ' (', 1) AS base_model, true_category = predicted_category AS is_right
FROM predictions
WHERE true_category IS NOT NULL AND predicted_category IS NOT NULL
