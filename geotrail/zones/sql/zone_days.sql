-- Every city on every date from the first to the last of the events.
SELECT city_id AS zone_id, day::DATE AS date
FROM cities, (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM geo_events)
