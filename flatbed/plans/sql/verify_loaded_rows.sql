WITH logged AS (
    SELECT table_name, file_name, count(*) AS loads, sum(row_count)::BIGINT AS logged_rows
    FROM (SELECT DISTINCT table_name, file_name, logged_at, coalesce(row_count, 0) AS row_count
          FROM audit_events WHERE msg_type = 'load')
    GROUP BY ALL
), present AS (
    SELECT table_name, file_name, count(*) AS stored_rows FROM warehouse_rows GROUP BY ALL
), compared AS (
    SELECT table_name, file_name, coalesce(loads, 0) AS loads,
           coalesce(logged_rows, 0) AS logged_rows, coalesce(stored_rows, 0) AS stored_rows
    FROM logged FULL JOIN present USING (table_name, file_name)
)
SELECT table_name, file_name,
       CASE WHEN file_name IS NULL THEN 'untraced' WHEN loads = 0 THEN 'unlogged'
            WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows < logged_rows THEN 'short'
            ELSE 'surplus' END AS state,
       loads, logged_rows, stored_rows
FROM compared
WHERE stored_rows <> logged_rows
