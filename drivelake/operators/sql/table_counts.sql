SELECT 'recordings' AS table_name, count(*) AS row_count FROM recordings
UNION ALL SELECT 'can_csv_lines', count(*) FROM can_csv_lines
UNION ALL SELECT 'gps_csv_lines', count(*) FROM gps_csv_lines
UNION ALL SELECT 'can_log', count(*) FROM can_log
UNION ALL SELECT 'gps_log', count(*) FROM gps_log
UNION ALL SELECT 'segment_rows', count(*) FROM segment_rows
UNION ALL SELECT 'segment_index', count(*) FROM segment_index
UNION ALL SELECT 'search_log', count(*) FROM search_log
