WITH envs AS (SELECT * FROM (VALUES ('dev'), ('prod')) e(env)),
vmax AS (SELECT env, var_name, max(var_value) AS var_value FROM path_vars GROUP BY 1, 2),
vars AS (SELECT env, map_from_entries(list(struct_pack(k := var_name, v := var_value))) AS m FROM vmax GROUP BY env),
raw AS (
  SELECT f.*, e.env,
         CASE e.env WHEN 'dev' THEN f.source_details.source_path_dev ELSE f.source_details.source_path_prod END AS sp,
         CASE e.env WHEN 'dev' THEN f.raw_database_dev ELSE f.raw_database_prod END AS rdb,
         CASE e.env WHEN 'dev' THEN f.raw_table_path_dev ELSE f.raw_table_path_prod END AS rp,
         CASE e.env WHEN 'dev' THEN f.intg_database_dev ELSE f.intg_database_prod END AS idb,
         CASE e.env WHEN 'dev' THEN f.intg_table_path_dev ELSE f.intg_table_path_prod END AS ip,
         v.m
  FROM flow_entries f JOIN envs e ON true LEFT JOIN vars v ON v.env = e.env),
resolved AS (
  SELECT entry_no, env, data_flow_id, data_flow_group, source_format, reader_options,
         source_details.source_schema AS source_schema,
         raw_table, intg_table, rdb AS raw_database, idb AS intg_database,
         raw_partition_columns, intg_partition_columns, raw_cdc_apply_changes, intg_cdc_apply_changes,
         CASE WHEN sp IS NULL THEN NULL ELSE list_reduce(list_prepend(sp, regexp_extract_all(sp, '\{([^{}]*)\}', 1)),
              lambda acc, n: CASE WHEN m[n] IS NOT NULL THEN replace(acc, '{' || n || '}', m[n]) ELSE acc END) END AS source_path,
         CASE WHEN rp IS NULL THEN NULL ELSE list_reduce(list_prepend(rp, regexp_extract_all(rp, '\{([^{}]*)\}', 1)),
              lambda acc, n: CASE WHEN m[n] IS NOT NULL THEN replace(acc, '{' || n || '}', m[n]) ELSE acc END) END AS raw_table_path,
         CASE WHEN ip IS NULL THEN NULL ELSE list_reduce(list_prepend(ip, regexp_extract_all(ip, '\{([^{}]*)\}', 1)),
              lambda acc, n: CASE WHEN m[n] IS NOT NULL THEN replace(acc, '{' || n || '}', m[n]) ELSE acc END) END AS intg_table_path
  FROM raw),
dup AS (SELECT data_flow_id FROM flow_entries WHERE data_flow_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
targets AS (
  SELECT env, entry_no, raw_table_path AS path FROM resolved WHERE raw_table_path IS NOT NULL
  UNION ALL SELECT env, entry_no, intg_table_path FROM resolved WHERE intg_table_path IS NOT NULL),
shared AS (
  SELECT DISTINCT t.env, t.entry_no FROM targets t
  JOIN (SELECT env, path FROM targets GROUP BY 1, 2 HAVING count(*) > 1) s USING (env, path)),
problems AS (
  SELECT r.env, r.entry_no, r.data_flow_id, p.problem
  FROM resolved r
  CROSS JOIN LATERAL (SELECT unnest(list_filter([
      CASE WHEN r.data_flow_id IS NULL THEN 'missing_id' END,
      CASE WHEN r.data_flow_id IN (SELECT data_flow_id FROM dup) THEN 'duplicate_id' END,
      CASE WHEN r.source_format IS NULL THEN 'missing_format' END,
      CASE WHEN r.source_format IS NOT NULL AND lower(r.source_format) NOT IN ('csv', 'json', 'parquet') THEN 'unsupported_format' END,
      CASE WHEN r.source_path IS NULL THEN 'missing_source_path' END,
      CASE WHEN regexp_matches(coalesce(r.source_path, ''), '\{[^{}]*\}') OR regexp_matches(coalesce(r.raw_table_path, ''), '\{[^{}]*\}')
             OR regexp_matches(coalesce(r.intg_table_path, ''), '\{[^{}]*\}') THEN 'unresolved_placeholder' END,
      CASE WHEN (r.source_path IS NOT NULL AND NOT starts_with(r.source_path, '/'))
             OR (r.raw_table_path IS NOT NULL AND NOT starts_with(r.raw_table_path, '/'))
             OR (r.intg_table_path IS NOT NULL AND NOT starts_with(r.intg_table_path, '/')) THEN 'relative_path' END,
      CASE WHEN (r.env, r.entry_no) IN (SELECT (env, entry_no) FROM shared) THEN 'shared_target' END,
      CASE WHEN r.source_path = r.raw_table_path OR starts_with(r.source_path, rtrim(r.raw_table_path, '/') || '/')
             OR r.source_path = r.intg_table_path OR starts_with(r.source_path, rtrim(r.intg_table_path, '/') || '/')
           THEN 'source_in_target' END], lambda x: x IS NOT NULL)) AS problem) p),
clean AS (SELECT * FROM resolved WHERE env = 'dev' AND entry_no NOT IN (SELECT entry_no FROM problems WHERE env = 'dev'))
