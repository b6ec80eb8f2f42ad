SELECT vehicle_id, list_sort(list(DISTINCT signal)) AS signals, count(*) AS n_rows
FROM can_log WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
