WITH counted AS (
    SELECT split_name, label_kind, label, count(*) AS row_count
    FROM (SELECT split_name, category, attack_type FROM prepared_flows)
    UNPIVOT (label FOR label_kind IN (category, attack_type))
    GROUP BY ALL
)
SELECT *, round_even(10000 * row_count / sum(row_count) OVER (PARTITION BY split_name, label_kind), 0) / 100 AS pct,
       round_even(10000 * sum(row_count) OVER (PARTITION BY label_kind, label)
                  / sum(row_count) OVER (PARTITION BY label_kind), 0) / 100 AS overall_pct
FROM counted
