SELECT split_name, column_name, count(*) AS missing_cells FROM $prepared_cells WHERE value IS NULL GROUP BY ALL
