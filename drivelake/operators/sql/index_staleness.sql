WITH s AS (SELECT DISTINCT vehicle_id, chunk_file FROM segment_rows),
i AS (SELECT DISTINCT vehicle_id, chunk_file FROM segment_index)
SELECT vehicle_id, chunk_file, 'not_indexed' AS status FROM (SELECT * FROM s EXCEPT SELECT * FROM i)
UNION ALL
SELECT vehicle_id, chunk_file, 'orphaned' AS status FROM (SELECT * FROM i EXCEPT SELECT * FROM s)
