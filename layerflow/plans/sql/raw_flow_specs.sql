-- @include _resolved.sql
SELECT data_flow_id, data_flow_group, source_format, source_path,
       coalesce(map_from_entries(reader_options), MAP {}) AS reader_options, source_schema,
       'parquet' AS target_format, raw_database AS target_database, raw_table AS target_table, raw_table_path AS target_path,
       list_filter(list_transform(string_split(coalesce(raw_partition_columns, ''), ','), lambda s: trim(s)), lambda s: s <> '') AS partition_columns,
       raw_cdc_apply_changes AS cdc_apply_changes
FROM clean
