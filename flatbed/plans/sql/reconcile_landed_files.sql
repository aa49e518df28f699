WITH pairs AS (
    SELECT f.file_name, r.table_name, f.landed_at,
           min(logged_at) FILTER (msg_type = 'load') AS loaded_at,
           bool_or(msg_type = 'error') AS failed
    FROM landed_files f
    LEFT JOIN feed_routes r ON contains(f.file_name, r.dir)
    LEFT JOIN audit_events a ON a.file_name = f.file_name AND a.table_name = r.table_name
    GROUP BY ALL)
SELECT file_name, table_name,
       CASE WHEN table_name IS NULL THEN 'unrouted'
            WHEN loaded_at IS NOT NULL THEN 'loaded'
            WHEN file_name IN (SELECT file_name FROM failed_queue) THEN 'queued'
            WHEN failed THEN 'lost'
            ELSE 'untried' END AS state,
       loaded_at,
       date_sub('minute', date_trunc('minute', landed_at), loaded_at) AS wait_minutes
FROM pairs
