WITH f AS (
    SELECT DISTINCT vehicle_id, ts, lat, lon FROM gps_log
    WHERE vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0.0 AND lon = 0.0)
), s AS (
    SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
    FROM f WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, lat, lon)
), g AS (
    SELECT *, (epoch_us(ts) - epoch_us(pts)) / 1e6 AS dt FROM s
), t AS (
    SELECT *, (sum(CASE WHEN dt > 300 THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY ts, lat, lon
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER AS trip_idx,
           CASE WHEN dt IS NOT NULL AND dt <= 300 THEN
               2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
                   + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))
           END AS km
    FROM g
)
SELECT vehicle_id, trip_idx, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s, coalesce(sum(km), 0.0) AS distance_km
FROM t GROUP BY vehicle_id, trip_idx
