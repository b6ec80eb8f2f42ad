WITH g AS (
    SELECT *, epoch_us(ts) // 1000000 AS sec,
           CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed_v,
           CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat_v,
           CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon_v
    FROM gps_log
), b AS (
    SELECT min(sec) AS s0, max(sec) AS s1 FROM g
), w AS (
    SELECT g.*, b.s0, b.s1, (g.sec - b.s0) // 60 AS window_idx FROM g, b
), numbered AS (
    SELECT window_idx, min(s0) + 60 * window_idx AS window_start,
           avg(speed_v) AS speed_mean, stddev_samp(speed_v) AS speed_std,
           max(lat_v) - min(lat_v) AS lat_range, max(lon_v) - min(lon_v) AS lon_range,
           (row_number() OVER (ORDER BY window_idx) - 1)::INTEGER AS chunk_id
    FROM w WHERE s0 + 60 * window_idx + 60 <= s1 GROUP BY window_idx
), cs AS (
    SELECT (epoch_us(c.ts) // 1000000 - b.s0) // 60 AS window_idx, c.signal,
           avg(CASE WHEN isnan(c.value) THEN NULL ELSE c.value END) AS mean,
           stddev_samp(CASE WHEN isnan(c.value) THEN NULL ELSE c.value END) AS std,
           max(CASE WHEN isnan(c.value) THEN NULL ELSE c.value END) AS max,
           min(CASE WHEN isnan(c.value) THEN NULL ELSE c.value END) AS min
    FROM can_log c, b WHERE epoch_us(c.ts) // 1000000 >= b.s0
    GROUP BY 1, 2
), m AS (
    SELECT window_idx,
           map_from_entries(list(struct_pack(k := signal, v := struct_pack(mean := mean, std := std, max := max, min := min)))) AS can_stats
    FROM cs WHERE window_idx IN (SELECT window_idx FROM numbered) GROUP BY window_idx
)
SELECT w.ts, w.vehicle_id, w.lat, w.lon, w.speed, w.heading, w.sec, n.chunk_id,
       'chunk_' || n.chunk_id || '.parquet' AS chunk_file, n.window_start,
       n.speed_mean, n.speed_std, n.lat_range, n.lon_range, coalesce(m.can_stats, MAP {}) AS can_stats
FROM w JOIN numbered n USING (window_idx) LEFT JOIN m USING (window_idx)
