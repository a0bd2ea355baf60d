WITH messages AS (
    SELECT DISTINCT message_id, received_at,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM trip_messages
),
cells AS (
    SELECT message_id, received_at, name, kind, json_extract_string(object, name) AS text,
           (json_type(object, name) = 'VARCHAR') = (kind IN ('text', 'time')) AS has_type
    FROM messages, ${trip_field_kinds}
),
accepted AS (
    SELECT message_id, received_at,
           if(bool_and(fits AND has_type) FILTER (text IS NOT NULL), 'loaded', 'quarantined') AS status,
           if(status = 'loaded', map(list(name), list(text)), NULL) AS texts
    FROM ${judged_cells}
    GROUP BY message_id, received_at
)
FROM ${typed_trip_fields}
