SELECT DISTINCT ts, vehicle_id, lat, lon, speed, heading FROM gps_log
