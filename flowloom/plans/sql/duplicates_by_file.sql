SELECT source_file, count(*) AS row_count, count(*) FILTER (flow_id > first_flow_id) AS duplicate_rows,
       count(*) - count(DISTINCT first_flow_id) AS within_file_rows, 100 * duplicate_rows / row_count AS duplicate_pct
FROM $flow_copies
GROUP BY source_file
