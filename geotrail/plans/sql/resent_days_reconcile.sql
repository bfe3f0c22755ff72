-- uses: plans.newest_deliveries
WITH before AS (
    SELECT date, event_type, lat, lon, unnest(event) FROM geo_events WHERE date IN (SELECT date FROM resent_events)
), after AS (
    SELECT date, event_type, lat, lon, unnest(event) FROM newest_deliveries
), marked AS (
    SELECT date, event_type, 'old' AS mark FROM before
    UNION ALL SELECT date, event_type, 'new' FROM after
    UNION ALL SELECT date, event_type, 'kept' FROM (FROM before INTERSECT ALL FROM after)
    UNION ALL SELECT date, event_type, 'removed' FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL SELECT date, event_type, 'added' FROM (FROM after EXCEPT ALL FROM before)
)
SELECT date, event_type, count(*) FILTER (mark = 'old') AS old_rows, count(*) FILTER (mark = 'new') AS new_rows,
    count(*) FILTER (mark = 'kept') AS kept_rows, count(*) FILTER (mark = 'removed') AS removed_rows,
    count(*) FILTER (mark = 'added') AS added_rows
FROM marked
GROUP BY ALL
