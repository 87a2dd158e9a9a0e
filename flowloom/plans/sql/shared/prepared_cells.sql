-- One row per prepared flow and model input, with NaN as null.
-- NaN is found by its text, as DuckDB may fold isnan() away by Parquet statistics that leave NaN out.
SELECT *, starts_with(column_name, 'proto_') AS is_indicator
FROM (
    SELECT row_id, split_name, category, attack_type,
           CASE WHEN COLUMNS(* EXCLUDE (row_id, split_name, category, attack_type))::VARCHAR NOT LIKE '%nan'
                THEN COLUMNS(* EXCLUDE (row_id, split_name, category, attack_type))::DOUBLE + 0 END
    FROM prepared_flows
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, split_name, category, attack_type))))
