-- uses: plans.candidate_pairs_never_contacted, operators.positioned
WITH places AS (
    SELECT * FROM positioned
    WHERE date = '2022-02-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, lat DESC, lon DESC) = 1
), strangers AS (
    SELECT user_left AS user_id, user_right AS suggested_id, shared_channels FROM candidate_pairs_never_contacted
    UNION ALL
    SELECT user_right, user_left, shared_channels FROM candidate_pairs_never_contacted
), measured AS (
    SELECT s.*, great_circle_km(a.lat, a.lon, b.lat, b.lon) AS distance_km
    FROM strangers s JOIN places a USING (user_id) JOIN places b ON b.user_id = suggested_id
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY shared_channels DESC, round(distance_km, 6), suggested_id))::INT AS suggestion_rank,
    suggested_id, shared_channels, distance_km
FROM measured
WHERE distance_km < 1001
QUALIFY suggestion_rank <= 5
