WITH events AS (
    SELECT DISTINCT file_name, table_name, logged_at, msg_type = 'load' AS loaded
    FROM audit_events WHERE msg_type IN ('load', 'error')),
numbered AS (
    SELECT *, count(*) FILTER (loaded) OVER (
        PARTITION BY file_name, table_name ORDER BY logged_at, loaded
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS episode
    FROM events)
SELECT file_name, table_name, min(logged_at) AS failed_at, count(*) FILTER (NOT loaded) AS attempts,
       max(logged_at) FILTER (loaded) AS recovered_at,
       date_sub('minute', failed_at, recovered_at) AS minutes_to_recover
FROM numbered
GROUP BY file_name, table_name, episode
HAVING attempts > 0
