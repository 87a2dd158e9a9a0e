SELECT training_id, epoch_no, category, count(*) FILTER (true_category = category) AS true_rows,
       count(*) FILTER (predicted_category = category) AS predicted_rows,
       count(*) FILTER (true_category = predicted_category) AS correct_rows,
       2 * correct_rows / (true_rows + predicted_rows) AS class_f1
FROM (SELECT *, unnest(list_distinct([true_category, predicted_category])) AS category FROM $usable_scores)
GROUP BY training_id, epoch_no, category
