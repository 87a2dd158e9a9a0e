SELECT category, feature, count(finite) AS value_count,
       quantile_cont(finite, 0.01) AS p01, quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50,
       quantile_cont(finite, 0.75) AS p75, quantile_cont(finite, 0.95) AS p95, quantile_cont(finite, 0.99) AS p99
FROM $flow_cells
GROUP BY category, feature
