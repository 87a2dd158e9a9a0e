WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS deliveries
    FROM (SELECT *, string_split(file_path, '/')[-1] AS source_file FROM capture_files)
    WHERE suffix(file_path, '_train.pcap.csv')
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY modified_at DESC, file_path DESC) = 1
), timed AS (SELECT file_path, count(cell_number) AS iat_rows FROM $capture_cells
    WHERE column_name = 'IAT' GROUP BY file_path)
SELECT source_file, $category AS category, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at, deliveries,
       coalesce(data_rows, 0) AS stored_rows, stored_rows - coalesce(iat_rows, 0) AS missing_iat
FROM versions LEFT JOIN $capture_counts USING (file_path, source_file) LEFT JOIN timed USING (file_path)
