SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label_index, count(*) AS train_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM prepared_flows
WHERE split_name = 'train'
GROUP BY category
