SELECT label_kind, label, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM flows) AS pct,
       (row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label))::INT AS rank_no
FROM (SELECT category, attack_type FROM $clean_flows) UNPIVOT (label FOR label_kind IN (category, attack_type))
GROUP BY label_kind, label
