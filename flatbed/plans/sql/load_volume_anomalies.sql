WITH loads AS (SELECT DISTINCT * FROM audit_events WHERE msg_type = 'load'),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(logged_at)::DATE, (SELECT max(logged_at)::DATE FROM loads),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY table_name),
volumes AS (
    SELECT c.table_name, c.day, coalesce(sum(row_count), 0)::BIGINT AS rows_loaded
    FROM calendar c LEFT JOIN loads l ON l.table_name = c.table_name AND l.logged_at::DATE = c.day
    GROUP BY ALL)
SELECT table_name, day, rows_loaded, median(rows_loaded) OVER earlier AS baseline,
       CASE WHEN rows_loaded > 3 * baseline THEN 'high'
            WHEN 3 * rows_loaded < baseline THEN 'low'
            ELSE 'normal' END AS flag
FROM volumes
WINDOW earlier AS (PARTITION BY table_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 14
