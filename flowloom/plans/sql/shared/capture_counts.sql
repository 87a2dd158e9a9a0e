-- Line counts of every capture with a header.
SELECT file_path, header.source_file, len(header.names)::INT AS header_cells,
       count(*) FILTER (NOT rejected) AS data_rows, count(*) FILTER (rejected) AS rejected_lines
FROM $capture_headers header LEFT JOIN $capture_body USING (file_path)
GROUP BY ALL
