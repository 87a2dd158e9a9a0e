SELECT category, feature, count(value) AS distinct_values, count(value) FILTER (owners = 1) AS exclusive_values
FROM (
    SELECT category, feature, value, count(*) OVER (PARTITION BY feature, value) AS owners
    FROM (SELECT DISTINCT category, feature, value FROM $flow_cells WHERE feature IN $suspect_names)
)
GROUP BY category, feature
