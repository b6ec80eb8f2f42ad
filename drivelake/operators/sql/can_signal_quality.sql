SELECT signal, lower(trim(signal)) AS canonical, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(DISTINCT vehicle_id) AS n_vehicles
FROM can_log GROUP BY signal
