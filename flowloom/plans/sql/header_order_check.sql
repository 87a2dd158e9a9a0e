WITH compared AS (SELECT file_path, names, arg_min(names, file_path) OVER () AS expected FROM $capture_headers),
placed AS (
    SELECT *, CASE WHEN len(names) = len(expected)
                   THEN list_filter(range(1, len(names) + 1), lambda place: names[place] <> expected[place])[1] END
                       AS place
    FROM compared
)
SELECT file_path,
       CASE WHEN names = expected THEN 'ok' WHEN place IS NULL THEN 'count_mismatch' ELSE 'order_mismatch' END
           AS status,
       len(expected)::INT AS expected_count, len(names)::INT AS found_count, (place - 1)::INT AS mismatch_index,
       expected[place] AS expected_name, names[place] AS found_name
FROM placed
