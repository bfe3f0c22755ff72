WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *') THEN replace(latitude, ',', '.')::DOUBLE END AS lat,
        CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *') THEN replace(longitude, ',', '.')::DOUBLE END AS lon
    FROM city_updates
), last_valid AS (
    SELECT * FROM parsed
    WHERE city_id IS NOT NULL AND (change_type = 'delete' OR (
        change_type = 'upsert' AND trim(city_name, ' ') <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
        AND timezone IN (SELECT name FROM pg_timezone_names())))
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, 'kept' AS status FROM cities WHERE city_id NOT IN (SELECT city_id FROM last_valid)
UNION ALL
SELECT city_id, trim(city_name, ' '), timezone, radians(lat), radians(lon),
    if(city_id IN (SELECT city_id FROM cities), 'updated', 'inserted')
FROM last_valid
WHERE change_type = 'upsert'
