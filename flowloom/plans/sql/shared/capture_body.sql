-- The lines after each header.
SELECT line.*, names, open_quote OR len(cells) > len(names) AS rejected
FROM $split_lines line JOIN $capture_headers USING (file_path)
WHERE NOT is_header
