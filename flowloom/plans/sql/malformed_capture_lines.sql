WITH texts AS (
    SELECT file_path, line_no, arg_min(column_name, place) AS text_column
    FROM $capture_cells JOIN $standard_headers USING (column_name)
    WHERE cell_number IS NULL
    GROUP BY file_path, line_no
)
SELECT file_path, line_no,
       CASE WHEN open_quote THEN 'open_quote'
            WHEN len(cells) > len(names) THEN 'too_many_cells'
            WHEN len(cells) < len(names) THEN 'too_few_cells'
            WHEN text_column IS NOT NULL THEN 'text_cell' END AS problem,
       rejected, len(names)::INT AS expected_cells, CASE WHEN NOT open_quote THEN len(cells)::INT END AS found_cells,
       text_column, line_text
FROM $capture_body LEFT JOIN texts USING (file_path, line_no)
WHERE problem IS NOT NULL
