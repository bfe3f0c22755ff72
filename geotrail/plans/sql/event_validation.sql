-- uses: operators.typed
SELECT date, event_type,
    CASE WHEN event_type NOT IN ('message', 'reaction', 'subscription') THEN 'unknown_type'
         WHEN actor IS NULL THEN 'no_actor'
         WHEN ts IS NULL THEN 'no_time'
         WHEN event_type = 'message' AND NOT has_position THEN 'no_position'
         WHEN event_type = 'subscription' AND subscription_channel IS NULL THEN 'no_channel'
         ELSE 'ok' END AS verdict,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM typed t
GROUP BY ALL
