SELECT source_file, feature, min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) AS distinct_values
FROM $flow_cells
WHERE feature IN $suspect_names
GROUP BY source_file, feature
