SELECT vehicle_id, chunk_file, TRY_CAST(regexp_extract(chunk_file, '^chunk_(\d+)\.parquet$', 1) AS INTEGER) AS chunk_id, ts, sec FROM segment_rows
