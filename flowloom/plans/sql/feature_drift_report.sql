WITH cells AS (
    SELECT category, feature, finite, false AS is_incoming FROM $flow_cells
    UNION ALL
    SELECT category, feature, CASE WHEN isfinite(value) THEN value END, true
    FROM $clean_arrivals UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
), placed AS (
    SELECT *,
           count(finite) FILTER (NOT is_incoming) OVER up_to
               / nullif(count(finite) FILTER (NOT is_incoming) OVER whole, 0) AS stored_share,
           count(finite) FILTER (is_incoming) OVER up_to
               / nullif(count(finite) FILTER (is_incoming) OVER whole, 0) AS incoming_share,
           finite NOT BETWEEN min(finite) FILTER (NOT is_incoming) OVER whole
                          AND max(finite) FILTER (NOT is_incoming) OVER whole AS is_outside
    FROM (SELECT * FROM cells UNION ALL SELECT * REPLACE ('all' AS category) FROM cells)
    WINDOW whole AS (PARTITION BY category, feature), up_to AS (PARTITION BY category, feature ORDER BY finite)
)
SELECT category, feature,
       count(*) FILTER (NOT is_incoming) AS stored_rows, count(*) FILTER (is_incoming) AS incoming_rows,
       count(finite) FILTER (NOT is_incoming) AS stored_values, count(finite) FILTER (is_incoming) AS incoming_values,
       max(abs(stored_share - incoming_share)) AS ks_distance,
       (sum(is_outside::INT) FILTER (is_incoming))::BIGINT AS outside_values
FROM placed
GROUP BY category, feature
