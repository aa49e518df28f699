WITH queued AS (
    SELECT file_name, table_name, count(DISTINCT message_id) AS messages,
           min(sent_at) AS first_queued_at, max(sent_at) AS last_queued_at
    FROM failed_queue JOIN feed_routes ON contains(file_name, dir)
    GROUP BY ALL),
latest_errors AS (
    SELECT file_name, table_name, error, count(*) OVER (PARTITION BY file_name, table_name) AS n
    FROM (SELECT DISTINCT * FROM audit_events WHERE msg_type = 'error')
    QUALIFY row_number() OVER (
        PARTITION BY file_name, table_name ORDER BY logged_at DESC, error DESC NULLS LAST) = 1)
SELECT queued.*, coalesce(n, 0) AS errors, error AS last_error
FROM queued
ANTI JOIN (FROM audit_events WHERE msg_type = 'load') USING (file_name, table_name)
LEFT JOIN latest_errors USING (file_name, table_name)
