SELECT ts, vehicle_id, signal, value FROM can_log
WHERE vehicle_id = 'KX-TEST-0001' AND ts >= TIMESTAMP '2024-03-04 00:00:00' AND ts <= TIMESTAMP '2024-03-18 00:00:00'
