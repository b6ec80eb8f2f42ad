SELECT ts, vehicle_id, lat, lon, speed, heading FROM gps_log
WHERE ts >= TIMESTAMP '2024-03-15 00:00:00' AND ts <= TIMESTAMP '2024-04-03 00:00:00'
ORDER BY ts, vehicle_id NULLS LAST, lat NULLS LAST, lon NULLS LAST, speed NULLS LAST, heading NULLS LAST
LIMIT 100
