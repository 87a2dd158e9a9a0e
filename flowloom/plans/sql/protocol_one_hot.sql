WITH coded AS (SELECT flow_id, TRY_CAST(round_even(protocol_type, 0) AS INT) AS protocol_code FROM flows)
SELECT flow_id, protocol_code,
       list_transform(codes, lambda code: (code IS NOT DISTINCT FROM protocol_code)::TINYINT) AS indicators
FROM (SELECT *, (SELECT list_sort(list_distinct(list(protocol_code))) FROM coded) AS codes FROM coded)
