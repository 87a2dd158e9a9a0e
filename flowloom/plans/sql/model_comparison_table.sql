WITH known AS (
    SELECT run_id, model_name, lower(category) AS prefix, class_precision, class_recall, class_f1
    FROM $class_report
    WHERE category IN ('Benign', 'DDoS', 'DoS', 'MQTT', 'Recon', 'Spoofing')
), wide AS (
    SELECT * FROM known
    PIVOT (first(class_precision) AS "precision", first(class_recall) AS recall, first(class_f1) AS f1
           FOR prefix IN ('benign', 'ddos', 'dos', 'mqtt', 'recon', 'spoofing'))
)
SELECT run_id, model_name, coalesce(COLUMNS(* EXCLUDE (run_id, model_name)), 0)
FROM (SELECT * FROM $overall_scores LEFT JOIN wide USING (run_id, model_name))
