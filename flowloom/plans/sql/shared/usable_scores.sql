SELECT training_id, epoch_no, true_category, scores[1] AS benign_score,
       categories[list_position(scores, list_max(scores))] AS predicted_category,
       scores[list_position(categories, true_category)]::DOUBLE AS true_score
FROM (SELECT *, ['Benign', 'DDoS', 'DoS', 'MQTT', 'Recon', 'Spoofing'] AS categories FROM epoch_scores)
WHERE list_contains(categories, true_category)
  AND len(scores) = 6 AND len(list_filter(scores, lambda score: isfinite(score))) = 6
