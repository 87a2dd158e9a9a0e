WITH cells AS $capture_cells,
contents AS (
    SELECT list((column_name, cell_number + 0, CASE WHEN cell_number IS NULL THEN cell END) ORDER BY column_name)
        AS content
    FROM $capture_body LEFT JOIN cells USING (file_path, line_no)
    WHERE NOT rejected
    GROUP BY file_path, line_no
),
counted AS (
    SELECT column_name, count(cell) AS filled, count(cell) - count(cell_number) AS text_cells,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS integers,
           (SELECT count(*) FROM contents) AS row_count,
           (SELECT count(*) - count(DISTINCT content) FROM contents) AS duplicate_rows
    FROM (SELECT DISTINCT unnest(names) AS column_name FROM $capture_headers) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT column_name, row_count - filled AS missing_cells, text_cells,
       CASE WHEN text_cells > 0 THEN 'string' WHEN integers = row_count THEN 'long' ELSE 'double' END AS data_type,
       CASE WHEN lower(column_name) IN ('protocol type', 'protocol') THEN 'Expected Categorical'
            WHEN text_cells > 0 THEN 'FLAG: Might need numeric conversion' ELSE 'OK' END AS status,
       row_count, duplicate_rows, 100 * duplicate_rows / nullif(row_count, 0) AS duplicate_pct
FROM counted
