SELECT category, feature, count(*) AS row_count, count(value) AS value_count,
       nullif(sum(value) / count(value), 'nan'::DOUBLE) AS mean_value,
       CASE WHEN count(finite) = count(value) THEN stddev_samp(finite) END AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM $flow_cells
GROUP BY category, feature
