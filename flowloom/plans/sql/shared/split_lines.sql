-- Non-blank capture lines with their unquoted cells. Commas outside quotes are marked, then split on.
SELECT *, string_split(file_path, '/')[-1] AS source_file,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       len(string_split(line_text, '"')) % 2 = 0 AS open_quote,
       list_transform(
           string_split(array_to_string(list_transform(string_split(line_text, '"'),
               lambda part, place: CASE WHEN place % 2 = 1 THEN replace(part, ',', chr(1)) ELSE part END), '"'),
                   chr(1)),
           lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
FROM capture_lines
WHERE suffix(file_path, '_train.pcap.csv') AND trim(line_text, ' ') <> ''
