WITH rounded AS (
    SELECT flow_id, TRY_CAST(round_even(protocol_type, 0) AS INT) AS code, feature,
           TRY_CAST(CASE WHEN feature = 'iat' AND value < 0 THEN 0 ELSE value END AS FLOAT)::DOUBLE AS value
    FROM $clean_arrivals UNPIVOT INCLUDE NULLS (value FOR feature IN ($scaled_features))
), scaled AS (
    SELECT flow_id,
           CASE WHEN code IN (SELECT TRY_CAST(round_even(protocol_type, 0) AS INT) FROM flows) THEN 'Proto_' || code END
               AS proto_column,
           feature, CASE WHEN isfinite(value) THEN ((value - median_value) / divisor)::FLOAT END AS value
    FROM rounded JOIN $scaler USING (feature)
)
SELECT * FROM scaled PIVOT (first(value) FOR feature IN ($scaled_features))
