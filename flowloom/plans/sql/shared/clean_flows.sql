-- Labelled flows with NaN as null and -0.0 as 0.0.
-- NaN is found by its text, as DuckDB may fold isnan() away by Parquet statistics that leave NaN out.
SELECT flow_id, source_file, $category AS category, $attack_type AS attack_type,
       CASE WHEN COLUMNS(* EXCLUDE (flow_id, source_file))::VARCHAR NOT LIKE '%nan'
            THEN COLUMNS(* EXCLUDE (flow_id, source_file)) + 0 END
FROM flows
