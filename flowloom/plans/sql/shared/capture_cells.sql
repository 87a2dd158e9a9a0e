-- The cells of data rows that are not missing. Text has a null number.
SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)', 'i')
               THEN ltrim(cell, '+')::DOUBLE END AS cell_number
FROM (
    SELECT file_path, line_no, place, names[place] AS column_name, trim(cells[place], ' ') AS cell
    FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM $capture_body WHERE NOT rejected)
    WHERE list_position(names, names[place]) = place
)
WHERE cell NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan',
                   'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
