WITH taken AS (
    SELECT training_id, best_epoch, benign_score + 0 AS threshold, true_category = 'Benign' AS is_benign
    FROM $usable_scores JOIN $stopping_points USING (training_id)
    WHERE epoch_no = best_epoch
), counted AS (
    SELECT *, dense_rank() OVER up_to AS point_no,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS mean_rank,
           count(*) FILTER (NOT is_benign) OVER up_to AS detected_attacks,
           count(*) FILTER (is_benign) OVER up_to AS false_alarms,
           nullif(count(*) FILTER (NOT is_benign) OVER whole, 0) AS attacks,
           nullif(count(*) FILTER (is_benign) OVER whole, 0) AS benign
    FROM taken
    WINDOW whole AS (PARTITION BY training_id), up_to AS (PARTITION BY training_id ORDER BY threshold)
)
SELECT DISTINCT training_id, point_no, best_epoch, threshold, detected_attacks, false_alarms,
       detected_attacks / attacks AS detection_rate, false_alarms / benign AS false_alarm_rate,
       (sum(mean_rank) FILTER (is_benign) OVER (PARTITION BY training_id) - benign * (benign + 1) / 2)
           / (attacks * benign) AS roc_auc
FROM counted
