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
)
SELECT n.vehicle_id, n.chunk_id, cs.signal, coalesce(cs.n_rows, 0) AS n_rows, cs.mean, cs.std, cs.max, cs.min
FROM numbered n LEFT JOIN cs USING (vehicle_id, window_idx)
