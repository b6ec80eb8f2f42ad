WITH d AS (
    SELECT vehicle_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM gps_log WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
)
SELECT vehicle_id, count(*) AS n_rows,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS n_no_fix,
       count(*) FILTER (WHERE lat = 0.0 AND lon = 0.0) AS n_zero_fix,
       count(*) FILTER (WHERE speed IS NULL OR isnan(speed)) AS n_no_speed,
       count(*) - min(d.n_distinct) AS n_repeated
FROM gps_log JOIN d USING (vehicle_id) GROUP BY vehicle_id
