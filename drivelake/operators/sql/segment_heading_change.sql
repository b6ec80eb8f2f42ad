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
)
, h AS (
    SELECT w.vehicle_id, w.window_idx, w.ts, CASE WHEN isnan(w.heading) THEN NULL ELSE w.heading END AS hd
    FROM w JOIN numbered n USING (vehicle_id, window_idx)
), steps AS (
    SELECT vehicle_id, window_idx,
           abs(hd - lag(hd) OVER (PARTITION BY vehicle_id, window_idx ORDER BY ts, hd)) AS d
    FROM h WHERE hd IS NOT NULL
), t AS (
    SELECT vehicle_id, window_idx, count(*) AS n_headings,
           sum(least(d - 360.0 * floor(d / 360.0), 360.0 - (d - 360.0 * floor(d / 360.0)))) AS heading_change
    FROM steps GROUP BY vehicle_id, window_idx
)
SELECT n.vehicle_id, n.chunk_id, n.window_start, coalesce(t.n_headings, 0) AS n_headings,
       coalesce(t.heading_change, 0.0) AS heading_change
FROM numbered n LEFT JOIN t USING (vehicle_id, window_idx)
