WITH cells AS $flow_cells,
binned AS (
    SELECT feature, source_file, category,
           CASE WHEN value IS NOT NULL THEN
               50 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                   // count(value) OVER (PARTITION BY feature)
           END AS bin
    FROM cells
    WHERE feature IN (SELECT feature FROM cells GROUP BY feature HAVING count(DISTINCT value) >= 100)
), pointwise AS (
    SELECT feature, bin,
           count(*) OVER (PARTITION BY feature) AS total,
           count(*) OVER (PARTITION BY feature, bin) AS of_bin,
           count(*) OVER (PARTITION BY feature, source_file) AS of_file,
           count(*) OVER (PARTITION BY feature, category) AS of_category,
           count(*) OVER (PARTITION BY feature, bin, source_file) AS with_file,
           count(*) OVER (PARTITION BY feature, bin, category) AS with_category
    FROM binned
)
SELECT feature, count(DISTINCT coalesce(bin, -1))::INT AS bins,
       coalesce(avg(ln(with_file * total / (of_bin * of_file))) / nullif(avg(ln(total / of_file)), 0), 0)
           AS nmi_source_file,
       coalesce(avg(ln(with_category * total / (of_bin * of_category))) / nullif(avg(ln(total / of_category)), 0), 0)
           AS nmi_category
FROM pointwise
GROUP BY feature
