WITH marked AS (
    SELECT *, coalesce(loss < min(loss) OVER (PARTITION BY training_id ORDER BY epoch_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM $epoch_losses
), waited AS (
    SELECT *, NOT bool_or(improves) OVER (PARTITION BY training_id ORDER BY epoch_no ROWS 2 PRECEDING) AS gives_up
    FROM marked
), stopped AS (
    SELECT *, min(epoch_no) FILTER (gives_up) OVER (PARTITION BY training_id) AS early_stop FROM waited
)
SELECT training_id, max(epoch_no) AS stop_epoch, bool_or(gives_up) AS stopped_early,
       max(epoch_no) FILTER (improves) AS best_epoch, min(loss) AS best_loss,
       arg_max(accuracy, epoch_no) FILTER (improves) AS best_accuracy
FROM stopped
WHERE early_stop IS NULL OR epoch_no <= early_stop
GROUP BY training_id
