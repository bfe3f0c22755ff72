-- uses: plans.candidate_pairs_never_contacted, operators.positioned
WITH spots AS (
    SELECT * FROM positioned WHERE date = '2022-02-01'
), measured AS (
    SELECT user_left, user_right, shared_channels, min(great_circle_km(a.lat, a.lon, b.lat, b.lon)) AS km
    FROM candidate_pairs_never_contacted LEFT JOIN spots a ON a.user_id = user_left LEFT JOIN spots b ON b.user_id = user_right
    GROUP BY ALL
)
SELECT CASE WHEN km < 1001 THEN 'near' WHEN km IS NULL THEN 'unknown' ELSE 'far' END AS proximity, shared_channels,
    count(*) AS pair_count, count(w.user_id) AS converted_pairs, count(w.user_id) / count(*) AS conversion_rate
FROM measured LEFT JOIN written w ON w.user_id = user_left AND w.contact_id = user_right
GROUP BY ALL
