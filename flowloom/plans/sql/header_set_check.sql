WITH compared AS (
    SELECT file_path, names, min(file_path) OVER () AS reference_file, arg_min(names, file_path) OVER () AS expected
    FROM $capture_headers
), differences AS (
    SELECT file_path, reference_file,
           list_sort(list_distinct(list_filter(expected, lambda name: NOT list_contains(names, name))))
               AS missing_columns,
           list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(expected, name)))) AS extra_columns
    FROM compared
)
SELECT file_path, reference_file, missing_columns = [] AND extra_columns = [] AS same_columns, missing_columns,
       extra_columns
FROM differences
