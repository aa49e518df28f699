WITH files AS (
    SELECT file_name, landed_at, list(body ORDER BY line_no) AS content
    FROM feed_lines JOIN landed_files USING (file_name)
    WHERE NOT regexp_full_match(body, '[ \t]*')
    GROUP BY ALL)
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name)
           AS original_file,
       len(content) AS line_count
FROM files
QUALIFY file_name <> original_file
