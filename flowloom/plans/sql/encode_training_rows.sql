SELECT row_id, split_name, label_index, CASE WHEN split_name = 'train' THEN class_weight END AS class_weight,
       list_transform(raw, lambda value: CASE WHEN isfinite(value) THEN value ELSE 0 END::FLOAT) AS inputs
FROM (
    SELECT row_id, split_name, category, list_value(*COLUMNS(* EXCLUDE (row_id, split_name, category, attack_type)))
        AS raw
    FROM prepared_flows
) LEFT JOIN $class_weights USING (category)
