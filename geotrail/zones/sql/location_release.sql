-- uses: operators.positioned
WITH fine_days AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY floor(lat * 128)::INT, floor(lon * 128)::INT, date) >= 5 AS in_1
    FROM (SELECT DISTINCT * FROM positioned)
), coarse_days AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY in_1, floor(lat * 16)::INT, floor(lon * 16)::INT, date) >= 5 AS in_2
    FROM fine_days
), weeks AS (
    SELECT *, count(DISTINCT user_id) OVER (
        PARTITION BY in_1 OR in_2, floor(lat * 16)::INT, floor(lon * 16)::INT, date_trunc('week', date)
    ) >= 5 AS in_3
    FROM coarse_days
), months AS (
    SELECT *, count(DISTINCT user_id) OVER (
        PARTITION BY in_1 OR in_2 OR in_3, floor(lat)::INT, floor(lon)::INT, date_trunc('month', date)
    ) >= 5 AS in_4
    FROM weeks
), released AS (
    SELECT *, CASE WHEN in_1 THEN 128 WHEN in_2 OR in_3 THEN 16 ELSE 1 END AS cells_per_degree,
        CASE WHEN in_1 OR in_2 THEN 'day' WHEN in_3 THEN 'week' ELSE 'month' END AS grain
    FROM months WHERE in_1 OR in_2 OR in_3 OR in_4
)
SELECT cells_per_degree, grain, date_trunc(grain, date)::DATE AS period_start,
    floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
    count(*) AS message_count, count(DISTINCT user_id) AS user_count
FROM released
GROUP BY ALL
