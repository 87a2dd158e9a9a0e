SELECT feature, count(DISTINCT value) AS distinct_values, count(*) - count(value) AS missing_cells,
       distinct_values < 100 AS few_valued
FROM $flow_cells
GROUP BY feature
