WITH ids AS (SELECT DISTINCT data_flow_id FROM flow_entries WHERE data_flow_id IS NOT NULL),
last AS (
  SELECT data_flow_id, max(modified_at) AS last_modified FROM landed_files
  WHERE NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '([^/]*)$', 1) LIKE '.%')
  GROUP BY 1)
SELECT i.data_flow_id, l.last_modified,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - l.last_modified) / 3600000000) AS BIGINT) AS hours_since,
       coalesce(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - l.last_modified) / 3600000000) > 48, true) AS stale
FROM ids i LEFT JOIN last l USING (data_flow_id)
