WITH files AS (
    SELECT file_path, names, $category AS category FROM $capture_headers
), sizes AS (
    SELECT category, count(*) AS row_count
    FROM (SELECT file_path FROM $capture_body WHERE NOT rejected) JOIN files USING (file_path)
    GROUP BY category
), cells AS (
    SELECT category, column_name, cell_number, CASE WHEN cell_number IS NULL THEN cell END AS cell_text
    FROM $capture_cells JOIN files USING (file_path)
)
SELECT category, column_name, count(cell_number) AS number_cells, count(cell_text) AS text_cells,
       row_count - number_cells - text_cells AS missing_cells,
       min(cell_number) AS min_value, max(cell_number) AS max_value, max(cell_text) AS max_text
FROM sizes
CROSS JOIN (SELECT DISTINCT unnest(names) AS column_name FROM files)
LEFT JOIN cells USING (category, column_name)
GROUP BY category, column_name, row_count
