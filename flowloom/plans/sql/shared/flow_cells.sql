-- One row per flow and feature.
SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
FROM $clean_flows UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
