WITH s AS (SELECT vehicle_id, chunk_file, TRY_CAST(regexp_extract(chunk_file, '^chunk_(\d+)\.parquet$', 1) AS INTEGER) AS chunk_id,
           avg(s) AS speed_mean, stddev_samp(s) AS speed_std, max(s) AS speed_max, min(s) AS speed_min,
           max(la) - min(la) AS lat_range, max(lo) - min(lo) AS lon_range,
           min(la) AS lat_min, max(la) AS lat_max, min(lo) AS lon_min, max(lo) AS lon_max,
           avg(h) AS heading_mean, count(*)::INTEGER AS num_rows, min(ts) AS start_ts, max(ts) AS end_ts
    FROM (SELECT *, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS s,
                 CASE WHEN isnan(lat) THEN NULL ELSE lat END AS la,
                 CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lo,
                 CASE WHEN isnan(heading) THEN NULL ELSE heading END AS h FROM segment_rows)
    GROUP BY vehicle_id, chunk_file),
e AS (
    SELECT r.vehicle_id, r.chunk_file, min(CASE WHEN isnan(r.can_brake_mean) THEN NULL ELSE r.can_brake_mean END) AS f_brake,
           min(CASE WHEN isnan(r.can_engine_rpm_mean) THEN NULL ELSE r.can_engine_rpm_mean END) AS f_engine_rpm,
           min(CASE WHEN isnan(r.can_speed_mean) THEN NULL ELSE r.can_speed_mean END) AS f_speed,
           min(CASE WHEN isnan(r.can_steering_mean) THEN NULL ELSE r.can_steering_mean END) AS f_steering,
           min(CASE WHEN isnan(r.can_throttle_mean) THEN NULL ELSE r.can_throttle_mean END) AS f_throttle
    FROM segment_rows r JOIN (SELECT vehicle_id, chunk_file, min(ts) AS t0 FROM segment_rows GROUP BY 1, 2) m
      ON r.vehicle_id IS NOT DISTINCT FROM m.vehicle_id AND r.chunk_file = m.chunk_file AND r.ts = m.t0
    GROUP BY r.vehicle_id, r.chunk_file
)
SELECT s.vehicle_id, s.chunk_file,
       'Vehicle driving segment from file ' || s.chunk_file || '.' ||
       ' Speed: mean=' || coalesce(printf('%.2f', s.speed_mean), 'nan') || ', std=' || coalesce(printf('%.2f', s.speed_std), 'nan') ||
       ', max=' || coalesce(printf('%.2f', s.speed_max), 'nan') || ', min=' || coalesce(printf('%.2f', s.speed_min), 'nan') || '.' ||
       ' GPS range: lat=[' || coalesce(printf('%.6f', s.lat_min), 'nan') || ', ' || coalesce(printf('%.6f', s.lat_max), 'nan') || '], lon=[' ||
       coalesce(printf('%.6f', s.lon_min), 'nan') || ', ' || coalesce(printf('%.6f', s.lon_max), 'nan') || '].' ||
       CASE WHEN e.f_brake IS NOT NULL THEN ' CAN brake: mean=' || printf('%.2f', e.f_brake) || '.' ELSE '' END ||
       CASE WHEN e.f_engine_rpm IS NOT NULL THEN ' CAN engine_rpm: mean=' || printf('%.2f', e.f_engine_rpm) || '.' ELSE '' END ||
       CASE WHEN e.f_speed IS NOT NULL THEN ' CAN speed: mean=' || printf('%.2f', e.f_speed) || '.' ELSE '' END ||
       CASE WHEN e.f_steering IS NOT NULL THEN ' CAN steering: mean=' || printf('%.2f', e.f_steering) || '.' ELSE '' END ||
       CASE WHEN e.f_throttle IS NOT NULL THEN ' CAN throttle: mean=' || printf('%.2f', e.f_throttle) || '.' ELSE '' END ||
       ' Heading: mean=' || coalesce(printf('%.1f', s.heading_mean), 'nan') || '.' ||
       ' Segment contains ' || s.num_rows || ' data points.' AS text_repr
FROM s JOIN e ON s.vehicle_id IS NOT DISTINCT FROM e.vehicle_id AND s.chunk_file = e.chunk_file
