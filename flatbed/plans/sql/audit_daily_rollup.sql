SELECT CASE grouping(table_name, day) WHEN 0 THEN 'table_day' WHEN 1 THEN 'table' ELSE 'all' END
           AS level,
       table_name, day,
       count(*) FILTER (msg_type = 'load') AS loads,
       count(*) FILTER (msg_type = 'error') AS errors,
       count(*) FILTER (msg_type = 'missing_column') AS added_columns,
       coalesce(sum(row_count) FILTER (msg_type = 'load'), 0)::BIGINT AS rows_loaded,
       count(DISTINCT file_name) AS files,
       errors / nullif(loads + errors, 0) AS error_rate
FROM (SELECT DISTINCT *, logged_at::DATE AS day FROM audit_events)
GROUP BY ROLLUP (table_name, day)
