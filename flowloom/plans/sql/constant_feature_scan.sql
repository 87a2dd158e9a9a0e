SELECT feature, count(*) AS total_files, count(*) FILTER (own_values = 1) AS constant_files,
       count(*) FILTER (own_values = 0) AS empty_files,
       count(DISTINCT lowest) FILTER (own_values = 1) AS constant_values
FROM (SELECT feature, count(DISTINCT value) AS own_values, min(value) AS lowest
    FROM $flow_cells GROUP BY feature, source_file)
GROUP BY feature
