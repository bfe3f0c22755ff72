SELECT date, event_type, lat, lon, unnest(event) FROM geo_events WHERE date = '2022-02-01'
