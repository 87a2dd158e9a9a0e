SELECT split_name, column_name AS feature, count(*) - count(value) AS missing_cells,
       count(value) - count(finite) AS infinite_cells, quantile_cont(finite, 0.5) AS median_value,
       quantile_cont(finite, 0.75) - quantile_cont(finite, 0.25) AS iqr, max(abs(finite)) AS max_abs
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM $prepared_cells WHERE NOT is_indicator)
GROUP BY split_name, column_name
