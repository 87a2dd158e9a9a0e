-- Quartiles of the features after clipping iat and rounding to 32-bit floats.
WITH rounded AS (
    SELECT feature, TRY_CAST(CASE WHEN feature = 'iat' AND value < 0 THEN 0 ELSE value END AS FLOAT)::DOUBLE AS value
    FROM $flow_cells
    WHERE feature NOT IN ('header_length', 'protocol_type')
), usable AS (SELECT feature, CASE WHEN isfinite(value) THEN value END AS value FROM rounded)
SELECT feature, count(value) AS value_count,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3,
       coalesce(nullif(q3 - q1, 0), 1) AS divisor
FROM usable
GROUP BY feature
