SELECT flow_id, source_file,
       (row_number() OVER (PARTITION BY source_file ORDER BY header_length DESC, flow_id))::INT AS rank_no,
       header_length, duration, rate, iat, protocol_type
FROM $clean_flows
WHERE header_length IS NOT NULL
QUALIFY rank_no <= 20
