SELECT count(*) AS row_count, count(*) - count(value) AS missing_rows,
       count(DISTINCT value) + (missing_rows > 0)::INT AS distinct_values,
       count(*) FILTER (finite = floor(finite)) AS whole_rows, row_count - whole_rows AS fractional_rows,
       100 * whole_rows / nullif(row_count, 0) AS whole_pct,
       100 * fractional_rows / nullif(row_count, 0) AS fractional_pct,
       avg(abs(finite - round(finite))) FILTER (finite <> floor(finite)) AS mean_distance
FROM $flow_cells
WHERE feature = 'protocol_type'
