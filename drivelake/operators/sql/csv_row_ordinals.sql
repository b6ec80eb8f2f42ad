WITH lines AS (
    SELECT recording_id, line_no,
           CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS clean
    FROM can_csv_lines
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
)
SELECT recording_id, line_no, row_idx FROM data
UNION ALL
SELECT recording_id, line_no, row_idx FROM (WITH lines AS (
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
) SELECT * FROM data)
