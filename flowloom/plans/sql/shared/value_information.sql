-- Mutual information between every feature and both labels, summed row by row.
WITH pointwise AS (
    SELECT feature, value,
           count(*) OVER (PARTITION BY feature) AS total,
           count(*) OVER (PARTITION BY feature, value) AS of_value,
           count(*) OVER (PARTITION BY feature, source_file) AS of_file,
           count(*) OVER (PARTITION BY feature, category) AS of_category,
           count(*) OVER (PARTITION BY feature, value, source_file) AS with_file,
           count(*) OVER (PARTITION BY feature, value, category) AS with_category
    FROM $flow_cells
)
SELECT feature, count(DISTINCT value) AS distinct_values,
       avg(ln(with_file * total / (of_value * of_file))) AS mi_source_file,
       avg(ln(with_category * total / (of_value * of_category))) AS mi_category,
       coalesce(mi_source_file / nullif(avg(ln(total / of_file)), 0), 0) AS nmi_source_file,
       coalesce(mi_category / nullif(avg(ln(total / of_category)), 0), 0) AS nmi_category
FROM pointwise
GROUP BY feature
