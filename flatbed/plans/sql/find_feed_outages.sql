WITH times AS (
    SELECT table_name, landed_at, bool_or(is_real) AS is_real
    FROM (SELECT table_name, landed_at, true AS is_real
          FROM landed_files JOIN feed_routes ON contains(file_name, dir)
          UNION ALL
          SELECT table_name, (SELECT max(landed_at) FROM landed_files), false FROM feed_routes)
    GROUP BY ALL),
gaps AS (
    SELECT table_name, lag(landed_at) OVER (PARTITION BY table_name ORDER BY landed_at) AS gap_start,
           landed_at AS gap_end, is_real
    FROM times)
SELECT table_name, gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds,
       NOT is_real AS ongoing
FROM gaps
WHERE gap_end > gap_start + INTERVAL 6 HOUR
