SELECT split_name, column_name, list_sort(list_distinct(list(value::INT))) AS found_values,
       count(*) FILTER (value = 1) AS one_rows, count(*) FILTER (value IS NULL OR value NOT IN (0, 1)) AS bad_rows,
       CASE WHEN bad_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM $prepared_cells
WHERE is_indicator
GROUP BY split_name, column_name
