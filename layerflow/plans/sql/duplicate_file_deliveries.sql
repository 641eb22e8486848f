WITH f AS (
  SELECT * FROM landed_files
  WHERE NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '([^/]*)$', 1) LIKE '.%')
    AND checksum IS NOT NULL),
r AS (SELECT *, first_value(file_id) OVER (PARTITION BY data_flow_id, checksum ORDER BY modified_at, file_id) AS duplicate_of FROM f)
SELECT data_flow_id, file_id, path, duplicate_of FROM r WHERE file_id <> duplicate_of
