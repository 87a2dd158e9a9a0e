SELECT nearest_whole, (row_number() OVER (ORDER BY count(*) DESC, nearest_whole))::INT AS rank_no,
       count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER () AS pct, avg(abs(protocol_type - nearest_whole)) AS mean_distance
FROM (
    SELECT protocol_type, round_even(protocol_type, 0)::BIGINT AS nearest_whole
    FROM flows
    WHERE isfinite(protocol_type) AND protocol_type <> floor(protocol_type)
)
GROUP BY nearest_whole
QUALIFY rank_no <= 10
