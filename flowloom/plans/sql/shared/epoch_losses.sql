SELECT training_id, epoch_no, count(*) AS scored_rows,
       avg(-ln(least(greatest(true_score, 1e-7), 1)) ORDER BY true_score) AS loss,
       avg((predicted_category = true_category)::INT) AS accuracy
FROM $usable_scores
GROUP BY training_id, epoch_no
