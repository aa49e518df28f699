SELECT file_name, table_name, database_name, schema_name, file_format
FROM landed_files LEFT JOIN feed_routes ON contains(file_name, dir)
