WITH counted AS (
    SELECT cell_number + 0 AS protocol_value, count(*) AS row_count
    FROM $capture_body LEFT JOIN (SELECT * FROM $capture_cells WHERE column_name = 'Protocol Type')
        USING (file_path, line_no)
    WHERE NOT rejected
    GROUP BY protocol_value
)
SELECT (row_number() OVER (ORDER BY row_count DESC, protocol_value NULLS LAST))::INT AS rank_no,
       protocol_value, row_count, 100 * row_count / sum(row_count) OVER () AS pct
FROM counted
QUALIFY rank_no <= 20
