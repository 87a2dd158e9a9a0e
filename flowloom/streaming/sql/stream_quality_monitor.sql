SELECT source_file, received_rows, count(*) AS flow_count, count(*) - count(DISTINCT [$features]) AS duplicate_flows,
       sum(45 - list_count([$features]))::BIGINT AS missing_cells, count(*) FILTER (iat < 0) AS negative_iat_flows,
       count(*) FILTER (protocol_type <> floor(protocol_type)) AS fractional_protocol_flows,
       count(*) - count(captured_at) AS undated_flows
FROM $clean_arrivals JOIN (SELECT source_file, count(*) AS received_rows FROM incoming_flows GROUP BY ALL)
    USING (source_file)
GROUP BY source_file, received_rows
