WITH files AS (
    SELECT feature, count(*) FILTER (own_values = 1) AS constant_files, count(*) AS total_files
    FROM (SELECT feature, count(DISTINCT value) AS own_values FROM $flow_cells GROUP BY feature, source_file)
    GROUP BY feature
)
SELECT feature, distinct_values, constant_files, total_files,
       CASE WHEN distinct_values < 100 THEN nmi_source_file END AS nmi_source_file,
       CASE WHEN distinct_values < 100 THEN nmi_category END AS nmi_category
FROM $value_information JOIN files USING (feature)
WHERE feature IN $suspect_names
