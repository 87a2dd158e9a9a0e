SELECT split_name, count(DISTINCT row_id) AS row_count, (count(DISTINCT column_name) + 2)::INT AS column_count,
       count(DISTINCT category) AS categories, count(DISTINCT attack_type) AS attack_types,
       count(*) - count(value) AS missing_cells,
       (count(DISTINCT column_name) FILTER (value IS NULL))::INT AS columns_with_missing,
       CASE WHEN missing_cells = 0 THEN 'PASS' ELSE 'WARNING' END AS missing_status,
       CASE WHEN bool_or(lower(column_name) = 'header_length') THEN 'FAIL' ELSE 'PASS' END AS header_length_status,
       (count(DISTINCT column_name) FILTER (is_indicator))::INT AS proto_columns,
       count(*) FILTER (is_indicator AND (value IS NULL OR value NOT IN (0, 1))) AS bad_proto_cells
FROM $prepared_cells
GROUP BY split_name
