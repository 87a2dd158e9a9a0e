WITH texts AS (
    SELECT file_path, count(*) AS text_cells, list(DISTINCT column_name) AS text_columns
    FROM $capture_cells JOIN $standard_headers USING (column_name)
    WHERE cell_number IS NULL
    GROUP BY file_path
), others AS (
    SELECT file_path, list(DISTINCT column_name) AS ignored_columns
    FROM (SELECT file_path, unnest(names) AS column_name FROM $capture_headers)
    ANTI JOIN $standard_headers USING (column_name)
    GROUP BY file_path
)
SELECT file_path, coalesce(text_cells, 0) AS text_cells, list_sort(coalesce(text_columns, [])) AS text_columns,
       list_sort(coalesce(ignored_columns, [])) AS ignored_columns
FROM $capture_headers LEFT JOIN texts USING (file_path) LEFT JOIN others USING (file_path)
