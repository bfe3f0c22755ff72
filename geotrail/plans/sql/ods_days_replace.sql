-- uses: plans.corrected_events
SELECT date, event_type, count(*) AS row_count,
    count(*) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS positioned_rows, delivery
FROM corrected_events
GROUP BY ALL
