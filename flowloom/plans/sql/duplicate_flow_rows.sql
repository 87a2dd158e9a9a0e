SELECT flow_id, source_file, first_flow_id, first_source_file, copies FROM $flow_copies WHERE flow_id > first_flow_id
