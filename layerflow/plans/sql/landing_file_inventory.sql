WITH f AS (
  SELECT *, NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '([^/]*)$', 1) LIKE '.%') AS is_data
  FROM landed_files)
SELECT data_flow_id,
       count(*) FILTER (WHERE is_data) AS data_files,
       count(*) FILTER (WHERE NOT is_data) AS marker_files,
       coalesce(sum(size_bytes) FILTER (WHERE is_data), 0)::BIGINT AS total_bytes,
       min(modified_at) FILTER (WHERE is_data) AS first_modified,
       max(modified_at) FILTER (WHERE is_data) AS last_modified,
       count(DISTINCT CAST(modified_at AS DATE)) FILTER (WHERE is_data) AS active_days
FROM f GROUP BY data_flow_id
