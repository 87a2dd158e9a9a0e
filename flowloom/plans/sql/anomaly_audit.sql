SELECT flow_id, (row_number() OVER (ORDER BY header_length DESC, flow_id))::INT AS rank_no, source_file, attack_type,
       header_length, duration, rate, iat, protocol_type
FROM $clean_flows
WHERE header_length IS NOT NULL
QUALIFY rank_no <= 20
