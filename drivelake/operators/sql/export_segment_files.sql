WITH g AS (
    SELECT *, epoch_us(ts) // 1000000 AS sec,
           CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed_v,
           CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat_v,
           CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon_v
    FROM gps_log WHERE vehicle_id IS NOT NULL
), b AS (
    SELECT vehicle_id, min(sec) AS s0, max(sec) AS s1 FROM g GROUP BY vehicle_id
), w AS (
    SELECT g.*, b.s0, b.s1, (g.sec - b.s0) // 60 AS window_idx FROM g JOIN b USING (vehicle_id)
), kept AS (
    SELECT vehicle_id, window_idx, min(s0) + 60 * window_idx AS window_start, count(*) AS n_rows,
           avg(speed_v) AS speed_mean, stddev_samp(speed_v) AS speed_std,
           max(lat_v) - min(lat_v) AS lat_range, max(lon_v) - min(lon_v) AS lon_range
    FROM w WHERE s0 + 60 * window_idx + 60 <= s1 GROUP BY vehicle_id, window_idx
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY vehicle_id ORDER BY window_idx) - 1)::INTEGER AS chunk_id
    FROM kept
), c AS (
    SELECT c.vehicle_id, c.signal, CASE WHEN isnan(c.value) THEN NULL ELSE c.value END AS v,
           (epoch_us(c.ts) // 1000000 - b.s0) // 60 AS window_idx
    FROM can_log c JOIN b USING (vehicle_id)
    WHERE c.vehicle_id IS NOT NULL AND epoch_us(c.ts) // 1000000 >= b.s0
), cs AS (
    SELECT c.vehicle_id, c.window_idx, c.signal, count(*) AS n_rows, avg(v) AS mean, stddev_samp(v) AS std,
           max(v) AS max, min(v) AS min
    FROM c JOIN numbered USING (vehicle_id, window_idx)
    GROUP BY c.vehicle_id, c.window_idx, c.signal
), p AS (
    SELECT n.vehicle_id, n.window_idx,
       max(CASE WHEN cs.signal = 'speed' THEN cs.mean END) AS can_speed_mean,
       max(CASE WHEN cs.signal = 'speed' THEN cs.std END) AS can_speed_std,
       max(CASE WHEN cs.signal = 'speed' THEN cs.max END) AS can_speed_max,
       max(CASE WHEN cs.signal = 'speed' THEN cs.min END) AS can_speed_min,
       max(CASE WHEN cs.signal = 'steering' THEN cs.mean END) AS can_steering_mean,
       max(CASE WHEN cs.signal = 'steering' THEN cs.std END) AS can_steering_std,
       max(CASE WHEN cs.signal = 'steering' THEN cs.max END) AS can_steering_max,
       max(CASE WHEN cs.signal = 'steering' THEN cs.min END) AS can_steering_min,
       max(CASE WHEN cs.signal = 'throttle' THEN cs.mean END) AS can_throttle_mean,
       max(CASE WHEN cs.signal = 'throttle' THEN cs.std END) AS can_throttle_std,
       max(CASE WHEN cs.signal = 'throttle' THEN cs.max END) AS can_throttle_max,
       max(CASE WHEN cs.signal = 'throttle' THEN cs.min END) AS can_throttle_min,
       max(CASE WHEN cs.signal = 'brake' THEN cs.mean END) AS can_brake_mean,
       max(CASE WHEN cs.signal = 'brake' THEN cs.std END) AS can_brake_std,
       max(CASE WHEN cs.signal = 'brake' THEN cs.max END) AS can_brake_max,
       max(CASE WHEN cs.signal = 'brake' THEN cs.min END) AS can_brake_min,
       max(CASE WHEN cs.signal = 'engine_rpm' THEN cs.mean END) AS can_engine_rpm_mean,
       max(CASE WHEN cs.signal = 'engine_rpm' THEN cs.std END) AS can_engine_rpm_std,
       max(CASE WHEN cs.signal = 'engine_rpm' THEN cs.max END) AS can_engine_rpm_max,
       max(CASE WHEN cs.signal = 'engine_rpm' THEN cs.min END) AS can_engine_rpm_min
    FROM numbered n LEFT JOIN cs USING (vehicle_id, window_idx)
    GROUP BY n.vehicle_id, n.window_idx
)
SELECT w.ts, w.vehicle_id, w.lat, w.lon, w.speed, w.heading, w.sec,
       'chunk_' || n.chunk_id || '.parquet' AS chunk_file,
       n.speed_mean, n.speed_std, n.lat_range, n.lon_range,
       p.can_speed_mean,
       p.can_speed_std,
       p.can_speed_max,
       p.can_speed_min,
       p.can_steering_mean,
       p.can_steering_std,
       p.can_steering_max,
       p.can_steering_min,
       p.can_throttle_mean,
       p.can_throttle_std,
       p.can_throttle_max,
       p.can_throttle_min,
       p.can_brake_mean,
       p.can_brake_std,
       p.can_brake_max,
       p.can_brake_min,
       p.can_engine_rpm_mean,
       p.can_engine_rpm_std,
       p.can_engine_rpm_max,
       p.can_engine_rpm_min
FROM w JOIN numbered n USING (vehicle_id, window_idx) JOIN p USING (vehicle_id, window_idx)
