WITH lines AS (
    SELECT recording_id, line_no,
           CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS clean
    FROM gps_csv_lines
), heads AS (
    SELECT recording_id, CASE WHEN NOT contains(clean, '"') THEN string_split(clean, ',')
           ELSE list_transform(regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND left(f, 1) = '"' AND right(f, 1) = '"'
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) END AS header
    FROM lines WHERE line_no = 0
), data AS (
    SELECT recording_id, line_no, (row_number() OVER (PARTITION BY recording_id ORDER BY line_no) - 1) AS row_idx,
           CASE WHEN NOT contains(clean, '"') THEN string_split(clean, ',')
           ELSE list_transform(regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND left(f, 1) = '"' AND right(f, 1) = '"'
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) END AS fields
    FROM lines WHERE line_no > 0 AND clean <> ''
), layout AS (
    SELECT r.recording_id, r.vehicle_id, r.origin_ts, coalesce(h.header, []) AS header,
           CASE WHEN list_contains(coalesce(h.header, []), 'lat') THEN 'lat' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'latitude') THEN 'latitude' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'Latitude') THEN 'Latitude' ELSE NULL END END END AS lat_col,
           CASE WHEN list_contains(coalesce(h.header, []), 'lon') THEN 'lon' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'longitude') THEN 'longitude' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'Longitude') THEN 'Longitude' ELSE NULL END END END AS lon_col,
           CASE WHEN list_contains(coalesce(h.header, []), 'speed') THEN 'speed' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'Speed') THEN 'Speed' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'spd') THEN 'spd' ELSE NULL END END END AS speed_col,
           CASE WHEN list_contains(coalesce(h.header, []), 'heading') THEN 'heading' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'Heading') THEN 'Heading' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'course') THEN 'course' ELSE CASE WHEN list_contains(coalesce(h.header, []), 'Course') THEN 'Course' ELSE NULL END END END END AS heading_col
    FROM recordings r LEFT JOIN heads h USING (recording_id) WHERE r.kind = 'gps'
), cells AS (
    SELECT d.recording_id, d.line_no, d.row_idx, l.vehicle_id, l.origin_ts,
           CASE WHEN l.lat_col IS NULL THEN NULL ELSE d.fields[list_position(l.header, l.lat_col)] END AS lat_cell,
           CASE WHEN l.lon_col IS NULL THEN NULL ELSE d.fields[list_position(l.header, l.lon_col)] END AS lon_cell,
           CASE WHEN l.speed_col IS NULL THEN NULL ELSE d.fields[list_position(l.header, l.speed_col)] END AS speed_cell,
           CASE WHEN l.heading_col IS NULL THEN NULL ELSE d.fields[list_position(l.header, l.heading_col)] END AS heading_cell
    FROM data d JOIN layout l USING (recording_id)
), rejected AS (
    SELECT DISTINCT recording_id FROM cells WHERE (lat_cell IS NOT NULL AND lat_cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(lat_cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) OR (lon_cell IS NOT NULL AND lon_cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(lon_cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) OR (speed_cell IS NOT NULL AND speed_cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(speed_cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) OR (heading_cell IS NOT NULL AND heading_cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(heading_cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'))
)
SELECT origin_ts + to_microseconds(row_idx * 1000000) AS ts, vehicle_id, coalesce((CASE WHEN lat_cell IS NULL OR lat_cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE TRY_CAST(trim(lat_cell) AS DOUBLE) END), 0.0) AS lat, coalesce((CASE WHEN lon_cell IS NULL OR lon_cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE TRY_CAST(trim(lon_cell) AS DOUBLE) END), 0.0) AS lon, coalesce((CASE WHEN speed_cell IS NULL OR speed_cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE TRY_CAST(trim(speed_cell) AS DOUBLE) END), 0.0) AS speed, coalesce((CASE WHEN heading_cell IS NULL OR heading_cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE TRY_CAST(trim(heading_cell) AS DOUBLE) END), 0.0) AS heading FROM cells ANTI JOIN rejected USING (recording_id)
