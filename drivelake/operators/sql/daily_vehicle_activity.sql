WITH g AS (
    SELECT vehicle_id, CAST(ts AS DATE) AS day, count(*) AS gps_fixes, min(ts) AS f, max(ts) AS l,
           avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END) AS gps_speed_mean
    FROM gps_log WHERE vehicle_id IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT vehicle_id, CAST(ts AS DATE) AS day, count(*) AS can_rows, min(ts) AS f, max(ts) AS l
    FROM can_log WHERE vehicle_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(g.vehicle_id, c.vehicle_id) AS vehicle_id, coalesce(g.day, c.day) AS day,
       coalesce(g.gps_fixes, 0) AS gps_fixes, coalesce(c.can_rows, 0) AS can_rows,
       least(coalesce(g.f, c.f), coalesce(c.f, g.f)) AS first_ts, greatest(coalesce(g.l, c.l), coalesce(c.l, g.l)) AS last_ts,
       g.gps_speed_mean
FROM g FULL OUTER JOIN c ON g.vehicle_id = c.vehicle_id AND g.day = c.day
