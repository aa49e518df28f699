WITH events AS (
    SELECT message_id, event, event_id,
           CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(timestamp * 1000000) END AS time
    FROM email_events)
SELECT message_id, event AS last_event, event_id AS last_event_id,
       min(time) OVER (PARTITION BY message_id) AS first_time, time AS last_time
FROM events
WHERE message_id IS NOT NULL AND event IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY time DESC, event_id DESC NULLS LAST, event DESC) = 1
