WITH r AS (SELECT *, TRY_CAST(regexp_extract(chunk_file, '^chunk_(\d+)\.parquet$', 1) AS INTEGER) AS cid FROM segment_rows WHERE vehicle_id = 'KX-TEST-0001'),
c AS (SELECT * FROM r WHERE cid = (SELECT min(cid) FROM r))
SELECT (row_number() OVER (ORDER BY ts, lat NULLS LAST, lon NULLS LAST, speed NULLS LAST, heading NULLS LAST))::INTEGER AS row_no,
       ts, lat, lon, speed, heading, count(*) OVER () AS total_rows
FROM c QUALIFY row_no <= 50
