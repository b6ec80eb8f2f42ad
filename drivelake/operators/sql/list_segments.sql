WITH f AS (SELECT DISTINCT vehicle_id, chunk_file FROM segment_rows)
SELECT vehicle_id, chunk_file,
       (row_number() OVER (PARTITION BY vehicle_id ORDER BY chunk_file))::INTEGER AS position,
       count(*) OVER (PARTITION BY vehicle_id) AS n_chunks
FROM f
