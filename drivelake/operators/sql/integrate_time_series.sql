WITH c AS (
    SELECT vehicle_id, signal, ts, max(value) AS value FROM can_log
    WHERE vehicle_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), p AS (
    SELECT * FROM (SELECT DISTINCT vehicle_id, ts FROM gps_log)
    JOIN (SELECT DISTINCT vehicle_id, signal FROM c) USING (vehicle_id)
), v AS (
    SELECT p.vehicle_id, p.ts, map(list(p.signal ORDER BY p.signal), list(c.value ORDER BY p.signal)) AS can_values
    FROM p ASOF JOIN c ON p.vehicle_id = c.vehicle_id AND p.signal = c.signal AND p.ts >= c.ts
    WHERE p.ts - c.ts <= INTERVAL 5 SECOND GROUP BY p.vehicle_id, p.ts
)
SELECT g.*, coalesce(v.can_values, MAP {}) AS can_values
FROM gps_log g LEFT JOIN v ON g.vehicle_id = v.vehicle_id AND g.ts = v.ts
