WITH numbers AS (SELECT file_path, line_no, feature, cell_number
    FROM $capture_cells JOIN $standard_headers USING (column_name)),
wide AS (SELECT * FROM numbers PIVOT (first(cell_number) FOR feature IN ($features)))
SELECT line.file_path, line.line_no, source_file, $category AS category, $attack_type AS attack_type, $features
FROM $capture_body line LEFT JOIN wide USING (file_path, line_no)
WHERE NOT rejected
