WITH contents AS (
    SELECT split_name, category, list(value ORDER BY column_name)::VARCHAR AS content
    FROM $prepared_cells
    GROUP BY row_id, split_name, category
), marked AS (
    SELECT *, bool_or(split_name = 'train') OVER (PARTITION BY content) AS seen,
           bool_or(split_name = 'train') OVER (PARTITION BY content, category) AS same_label
    FROM contents
)
SELECT split_name, category, count(*) AS row_count, count(*) FILTER (seen) AS seen_in_train,
       count(*) FILTER (same_label) AS seen_with_same_label, 100 * seen_in_train / row_count AS seen_pct
FROM marked
WHERE split_name <> 'train'
GROUP BY split_name, category
