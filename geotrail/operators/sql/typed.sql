-- Raw events with their members as columns, and the parsed time, ids and position.
WITH flat AS (
    SELECT date, event_type, lat, lon, unnest(event) FROM geo_events
), parsed AS (
    SELECT *,
        coalesce(message_ts, datetime) AS time_text,
        CASE WHEN regexp_full_match("user", ' *[+-]?[0-9]+ *') THEN try_cast("user" AS BIGINT) END AS subscriber,
        CASE WHEN regexp_full_match(reaction_from, ' *[+-]?[0-9]+ *') THEN try_cast(reaction_from AS BIGINT) END AS reactor
    FROM flat
)
SELECT *,
    CASE WHEN time_text >= '0001'
          AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
         THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) END AS ts,
    CASE WHEN event_type = 'message' THEN message_from
         WHEN event_type IN ('reaction', 'subscription') THEN coalesce(subscriber, reactor) END AS actor,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS has_position
FROM parsed
