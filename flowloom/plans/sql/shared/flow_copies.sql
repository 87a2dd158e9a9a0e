-- Every flow beside the first of its equals.
SELECT flow_id, source_file, category,
       min(flow_id) OVER equals AS first_flow_id,
       arg_min(source_file, flow_id) OVER equals AS first_source_file,
       count(*) OVER equals AS copies
FROM $clean_flows
WINDOW equals AS (PARTITION BY $features)
