SELECT source_file, count(DISTINCT flow_id) AS row_count,
       count(*) FILTER (feature = 'iat' AND value < 0) AS negative_iat_rows,
       count(*) FILTER (feature = 'header_length' AND value > cap) AS capped_header_rows,
       count(*) FILTER (feature = 'protocol_type' AND finite <> floor(finite)) AS rounded_protocol_rows,
       count(DISTINCT flow_id) FILTER (finite IS NULL) AS unusable_rows, cap AS header_cap
FROM (SELECT *, $header_cap AS cap FROM $flow_cells)
GROUP BY source_file, cap
