SELECT category, feature, count(value) AS value_count, nullif(sum(value) / count(value), 'nan'::DOUBLE) AS mean_value,
       CASE WHEN bool_and(isfinite(value)) THEN stddev_samp(CASE WHEN isfinite(value) THEN value END) END AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM $clean_arrivals UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
GROUP BY category, feature
