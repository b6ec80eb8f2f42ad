SELECT vehicle_id, min(epoch_us(ts) // 1000000) AS s0, max(epoch_us(ts) // 1000000) AS s1,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes
FROM gps_log WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
