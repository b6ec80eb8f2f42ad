WITH episodes AS (
    WITH c AS (
        SELECT vehicle_id, signal, ts, max(value) AS value FROM can_log
        WHERE vehicle_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND signal IN ('brake', 'speed')
        GROUP BY vehicle_id, signal, ts
    ), b AS (
        SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pvalue
        FROM c WHERE signal = 'brake' WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)
    ), r AS (
        SELECT *, sum(CASE WHEN pvalue > 0 AND ts - pts <= INTERVAL 5 SECOND THEN 0 ELSE 1 END)
            OVER (PARTITION BY vehicle_id ORDER BY ts) AS run
        FROM b WHERE value > 0
    ), e AS (
        SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, max(value) AS peak_brake
        FROM r GROUP BY vehicle_id, run
    ), g AS (
        SELECT vehicle_id, ts, min({'lat': lat, 'lon': lon}) AS place FROM gps_log
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
        GROUP BY vehicle_id, ts
    )
    SELECT e.*, CASE WHEN start_ts - v.ts <= INTERVAL 5 SECOND THEN v.value END AS speed,
           CASE WHEN start_ts - g.ts <= INTERVAL 5 SECOND THEN g.place.lat END AS lat,
           CASE WHEN start_ts - g.ts <= INTERVAL 5 SECOND THEN g.place.lon END AS lon
    FROM e ASOF LEFT JOIN (FROM c WHERE signal = 'speed') v ON e.vehicle_id = v.vehicle_id AND e.start_ts >= v.ts
    ASOF LEFT JOIN g ON e.vehicle_id = g.vehicle_id AND e.start_ts >= g.ts
), fixes AS (
    SELECT vehicle_id, lat, lon, max(CASE WHEN NOT isnan(speed) THEN speed END) AS speed FROM gps_log
    WHERE vehicle_id IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
    GROUP BY vehicle_id, ts, lat, lon
), positions AS (
    SELECT vehicle_id, lat, lon, speed, 0 AS braking FROM fixes
    UNION ALL SELECT NULL, lat, lon, NULL, 1 FROM episodes
)
SELECT z::INT AS zoom, floor(2 ** z * (lon + 180) / 360)::INT AS x,
       floor(2 ** z * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS y,
       count(vehicle_id) AS n_fixes, count(DISTINCT vehicle_id) AS n_vehicles, avg(speed) AS speed_mean,
       sum(braking)::BIGINT AS n_braking
FROM positions, range(17) AS r(z)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
GROUP BY ALL HAVING count(vehicle_id) > 0
