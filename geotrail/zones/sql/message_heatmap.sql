-- uses: operators.positioned
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
    count(*) AS message_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([1, 16, 128]) AS cells_per_degree FROM positioned)
GROUP BY ALL
