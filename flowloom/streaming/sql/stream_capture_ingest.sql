WITH filled AS (
    SELECT file_path, count(cell_number) AS numbers
    FROM $capture_cells JOIN $standard_headers USING (column_name) GROUP BY file_path
)
SELECT file_path, $category AS category, data_rows AS stored_rows, 45 * data_rows - coalesce(numbers, 0) AS null_cells,
       rejected_lines
FROM $capture_counts LEFT JOIN filled USING (file_path)
