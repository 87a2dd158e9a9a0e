SELECT date_trunc('hour', make_timestamp(epoch_us(captured_at))) AS hour_start, category,
       count(*) AS flow_count, count(DISTINCT source_file) AS file_count
FROM $clean_arrivals
GROUP BY ALL
