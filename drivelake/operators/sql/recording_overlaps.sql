WITH c AS (
    SELECT recording_id, count(*) AS n FROM can_csv_lines
    WHERE line_no > 0 AND (CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END) <> ''
    GROUP BY recording_id
    UNION ALL
    SELECT recording_id, count(*) AS n FROM gps_csv_lines
    WHERE line_no > 0 AND (CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END) <> ''
    GROUP BY recording_id
), s AS (
    SELECT r.recording_id, r.vehicle_id, r.kind, r.origin_ts AS t0,
           r.origin_ts + to_microseconds((c.n - 1) * CASE WHEN r.kind = 'can' THEN 100000 ELSE 1000000 END) AS t1
    FROM recordings r JOIN c USING (recording_id)
)
SELECT a.recording_id AS recording_id_a, b.recording_id AS recording_id_b, a.vehicle_id, a.kind,
       (epoch_us(least(a.t1, b.t1)) - epoch_us(greatest(a.t0, b.t0))) / 1e6 AS overlap_s
FROM s a JOIN s b ON a.vehicle_id = b.vehicle_id AND a.kind = b.kind AND a.recording_id < b.recording_id
WHERE a.t0 <= b.t1 AND b.t0 <= a.t1
