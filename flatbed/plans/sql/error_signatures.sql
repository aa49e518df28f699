WITH errors AS (
    SELECT DISTINCT *, regexp_replace(replace(error, file_name, '<file>'), '[0-9]+', '#', 'g') AS text
    FROM audit_events WHERE msg_type = 'error')
SELECT coalesce(lower(trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS signature,
       count(*) AS events, count(DISTINCT file_name) AS file_count,
       count(DISTINCT table_name) AS table_count,
       min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at
FROM errors
GROUP BY ALL
