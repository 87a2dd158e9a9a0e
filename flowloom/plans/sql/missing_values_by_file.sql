SELECT source_file, feature, count(*) - count(value) AS missing_cells, count(*) AS row_count,
       100 * missing_cells / row_count AS missing_pct, count(value) = 0 AS all_missing
FROM $flow_cells
GROUP BY source_file, feature
HAVING missing_cells > 0
