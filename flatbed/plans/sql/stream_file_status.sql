SELECT file_name, table_name, msg_type AS status, logged_at AS status_at,
       if(msg_type = 'load', row_count, NULL) AS row_count,
       count(*) FILTER (msg_type = 'error') OVER (PARTITION BY file_name, table_name) AS errors
FROM audit_events
WHERE msg_type IN ('load', 'error')
QUALIFY row_number() OVER (
    PARTITION BY file_name, table_name
    ORDER BY logged_at DESC, msg_type = 'load' DESC, audit_events.row_count DESC NULLS LAST) = 1
