SELECT vehicle_id, signal, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, max(v) AS max, min(v) AS min
FROM (SELECT vehicle_id, signal, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM can_log)
GROUP BY vehicle_id, signal
