SELECT DISTINCT ts, vehicle_id, signal, value FROM can_log
