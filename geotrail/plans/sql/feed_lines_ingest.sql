WITH lines AS (
    SELECT DISTINCT line_id, payload, CASE WHEN json_valid(payload) THEN payload END AS doc FROM feed_lines
), fields AS (
    SELECT *, doc ->> '$.date' AS date_text, doc ->> '$.event_type' AS type_text,
        doc ->> '$.event.user' AS user_text, doc ->> '$.event.reaction_from' AS reactor_text,
        coalesce(doc ->> '$.event.message_ts', doc ->> '$.event.datetime') AS time_text,
        list_bool_or(list_transform(
            ['message_from', 'message_to', 'subscription_channel', 'message_id', 'channel_id'],
            lambda name: json_type(doc, '$.event.' || name) <> 'NULL'
                AND (json_type(doc, '$.event.' || name) NOT IN ('BIGINT', 'UBIGINT')
                     OR try_cast(doc ->> ('$.event.' || name) AS BIGINT) IS NULL)
        )) AS has_bad_id
    FROM lines
), judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.lat') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(doc, '$.lon') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(doc, '$.event') NOT IN ('NULL', 'OBJECT') OR has_bad_id THEN 'bad_type'
        WHEN try_cast(date_text AS DATE) IS NULL OR date_text < '0001' OR NOT regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
          OR coalesce(type_text, '') = '' THEN 'bad_key'
        ELSE 'ok' END AS status
    FROM fields
), good AS (
    SELECT line_id, try_cast(date_text AS DATE) AS date, type_text AS event_type,
        try_cast(doc ->> '$.lat' AS DOUBLE) AS lat, try_cast(doc ->> '$.lon' AS DOUBLE) AS lon,
        CASE WHEN type_text = 'message' THEN try_cast(doc ->> '$.event.message_from' AS BIGINT)
             WHEN type_text IN ('reaction', 'subscription') THEN coalesce(
                 CASE WHEN regexp_full_match(user_text, ' *[+-]?[0-9]+ *') THEN try_cast(user_text AS BIGINT) END,
                 CASE WHEN regexp_full_match(reactor_text, ' *[+-]?[0-9]+ *') THEN try_cast(reactor_text AS BIGINT) END)
        END AS user_id,
        CASE WHEN time_text >= '0001'
              AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
             THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) END AS event_ts
    FROM judged
    WHERE status = 'ok'
)
SELECT line_id, status, date, event_type, lat, lon, user_id, event_ts FROM judged LEFT JOIN good USING (line_id)
