SELECT label_kind, label, count(*) AS row_count, count(DISTINCT file_path) AS file_count
FROM (
    SELECT file_path, unnest(['total', 'category', 'attack_type']) AS label_kind,
           unnest(['all', $category, $attack_type]) AS label
    FROM $capture_body
    WHERE NOT rejected
)
GROUP BY label_kind, label
