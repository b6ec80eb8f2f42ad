WITH d AS (SELECT DISTINCT vehicle_id, ts FROM gps_log WHERE vehicle_id IS NOT NULL),
p AS (SELECT vehicle_id, lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT vehicle_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 10
