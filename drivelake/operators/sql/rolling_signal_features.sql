SELECT ts, vehicle_id, signal, value, count(v) OVER w AS n_values, avg(v) OVER w AS mean,
       CASE WHEN stddev_samp(v) OVER w < 1e-6 THEN 0 ELSE stddev_samp(v) OVER w END AS std,
       max(v) OVER w AS max, min(v) OVER w AS min
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM can_log WHERE vehicle_id IS NOT NULL)
WINDOW w AS (PARTITION BY vehicle_id, signal ORDER BY ts
             RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW)
