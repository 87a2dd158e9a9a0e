SELECT first_flow_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       list_sort(list(DISTINCT category)) AS categories,
       first(category ORDER BY members DESC, category) AS majority_category, count(*) - max(members) AS minority_rows
FROM (SELECT *, count(*) OVER (PARTITION BY first_flow_id, category) AS members FROM $flow_copies)
GROUP BY first_flow_id
HAVING count(DISTINCT category) > 1
