-- uses: plans.rule_pairs, operators.positioned
WITH compared AS (
    SELECT user_left, user_right, great_circle_km(l.lat, l.lon, r.lat, r.lon) AS km
    FROM (SELECT DISTINCT date, user_left, user_right FROM rule_pairs WHERE date = '2022-02-01') p
    JOIN positioned l ON l.date = p.date AND l.user_id = user_left
    JOIN positioned r ON r.date = p.date AND r.user_id = user_right
)
SELECT user_left, user_right, count(*) AS message_pairs, count(*) FILTER (km < 1001) AS near_pairs,
    min(km) AS distance_km
FROM compared
GROUP BY ALL
