-- Each incoming flow once, labelled, with NaN as null and -0.0 as 0.0.
-- NaN is found by its text, as DuckDB may fold isnan() away by Parquet statistics that leave NaN out.
SELECT DISTINCT flow_id, source_file, captured_at, $category AS category,
       CASE WHEN COLUMNS(* EXCLUDE (flow_id, source_file, captured_at))::VARCHAR NOT LIKE '%nan'
            THEN COLUMNS(* EXCLUDE (flow_id, source_file, captured_at)) + 0 END
FROM incoming_flows
