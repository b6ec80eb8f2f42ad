WITH s AS (SELECT vehicle_id, chunk_file, TRY_CAST(regexp_extract(chunk_file, '^chunk_(\d+)\.parquet$', 1) AS INTEGER) AS chunk_id,
           avg(s) AS speed_mean, stddev_samp(s) AS speed_std, max(s) AS speed_max, min(s) AS speed_min,
           max(la) - min(la) AS lat_range, max(lo) - min(lo) AS lon_range,
           min(la) AS lat_min, max(la) AS lat_max, min(lo) AS lon_min, max(lo) AS lon_max,
           avg(h) AS heading_mean, count(*)::INTEGER AS num_rows, min(ts) AS start_ts, max(ts) AS end_ts
    FROM (SELECT *, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS s,
                 CASE WHEN isnan(lat) THEN NULL ELSE lat END AS la,
                 CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lo,
                 CASE WHEN isnan(heading) THEN NULL ELSE heading END AS h FROM segment_rows)
    GROUP BY vehicle_id, chunk_file)
SELECT vehicle_id, chunk_file, chunk_id, speed_mean, speed_std, lat_range, lon_range, num_rows, start_ts, end_ts FROM s
