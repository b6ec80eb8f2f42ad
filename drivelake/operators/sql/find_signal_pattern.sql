WITH s AS (
    SELECT vehicle_id, date_trunc('second', ts) AS second, avg(value) AS value FROM can_log
    WHERE signal = 'speed' AND vehicle_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
), d AS (
    SELECT vehicle_id, second - to_seconds(i) AS start_ts, sqrt(avg((value - (60 - 2 * i)) ** 2)) AS distance
    FROM s, range(30) AS r(i) GROUP BY ALL HAVING count(*) = 30
)
SELECT vehicle_id, arg_min(start_ts, (distance, start_ts)) AS start_ts, min(distance) AS distance
FROM d GROUP BY vehicle_id
