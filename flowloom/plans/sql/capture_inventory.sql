SELECT file_path, source_file AS base_name, suffix(file_path, '_train.pcap.csv') AS is_capture,
       CASE WHEN is_capture THEN $category END AS category,
       CASE WHEN is_capture THEN $attack_type END AS attack_type,
       CASE WHEN is_capture THEN coalesce(header_cells, 0) END AS header_cells,
       CASE WHEN is_capture THEN coalesce(data_rows, 0) END AS data_rows,
       CASE WHEN is_capture THEN coalesce(rejected_lines, 0) END AS rejected_lines
FROM (SELECT file_path, string_split(file_path, '/')[-1] AS source_file FROM capture_files)
LEFT JOIN $capture_counts USING (file_path, source_file)
