-- uses: mobility.hops, operators.placed_messages
WITH shares AS (
    SELECT user_id, city_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM (SELECT DISTINCT user_id, ts, lat, lon, city_id FROM placed_messages WHERE ts IS NOT NULL)
    GROUP BY user_id, city_id
), users AS (
    SELECT user_id, count(*)::INT AS city_count, first(city_id ORDER BY share DESC, city_id) AS main_city_id,
        -sum(share * log2(share)) AS city_entropy
    FROM shares
    GROUP BY ALL
)
SELECT user_id, count(*) AS point_count, city_count, coalesce(sum(hop_km), 0) AS path_km, main_city_id,
    sqrt(avg(pow(great_circle_km(lat, lon, degrees(rad_latitude), degrees(rad_longitude)), 2))) AS radius_km,
    abs(city_entropy) AS city_entropy
FROM hops JOIN users USING (user_id) JOIN cities ON city_id = main_city_id
GROUP BY ALL
