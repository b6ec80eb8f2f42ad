WITH f AS (
    SELECT DISTINCT vehicle_id, ts, lat, lon FROM gps_log
    WHERE vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0.0 AND lon = 0.0)
), s AS (
    SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
    FROM f WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, lat, lon)
), t AS (
    SELECT *, coalesce(ts - pts <= INTERVAL 300 SECOND, false) AS same,
           sum(CASE WHEN ts - pts <= INTERVAL 300 SECOND THEN 0 ELSE 1 END)
               OVER (PARTITION BY vehicle_id ORDER BY ts, lat, lon ROWS UNBOUNDED PRECEDING) AS trip
    FROM s
), trips AS (
    SELECT vehicle_id, trip, min(ts)::DATE AS day, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS secs,
           sum(CASE WHEN same THEN 2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) ELSE 0 END) AS km
    FROM t GROUP BY vehicle_id, trip
)
SELECT vehicle_id, day, count(*) AS trips, sum(km) AS distance_km, sum(secs) AS moving_s
FROM trips GROUP BY vehicle_id, day
