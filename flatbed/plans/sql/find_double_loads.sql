WITH loads AS (
    SELECT DISTINCT file_name, table_name, logged_at, coalesce(row_count, 0) AS n
    FROM audit_events WHERE msg_type = 'load'),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_name, table_name ORDER BY logged_at DESC, n DESC) AS age
    FROM loads)
SELECT file_name, table_name, count(*) AS loads, min(logged_at) AS first_loaded_at,
       max(logged_at) AS last_loaded_at, (sum(n) FILTER (age > 1))::BIGINT AS surplus_rows
FROM ranked
GROUP BY ALL
HAVING count(*) > 1
