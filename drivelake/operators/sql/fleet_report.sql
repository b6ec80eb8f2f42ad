SELECT vehicle_id, signal, day, grouping(vehicle_id) = 1 AS all_vehicles, grouping(signal) = 1 AS all_signals,
       grouping(day) = 1 AS all_days, count(*) AS n_rows, count(DISTINCT vehicle) AS n_vehicles,
       CASE WHEN grouping(signal) = 0 THEN avg(v) END AS mean,
       CASE WHEN grouping(signal) = 0 THEN max(v) END AS max,
       CASE WHEN grouping(signal) = 0 THEN min(v) END AS min
FROM (SELECT vehicle_id, vehicle_id AS vehicle, signal, CAST(ts AS DATE) AS day, CASE WHEN NOT isnan(value) THEN value END AS v
      FROM can_log)
GROUP BY CUBE (vehicle_id, signal, day)
