SELECT table_name, file_name, loaded_at,
       count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS removed_rows
FROM (
    SELECT *, file_name IS NULL OR row_no IS NULL OR row_number() OVER (
        PARTITION BY table_name, file_name, row_no ORDER BY loaded_at DESC) = 1 AS stays
    FROM warehouse_rows
)
GROUP BY ALL
