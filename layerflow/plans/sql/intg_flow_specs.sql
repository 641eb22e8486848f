-- @include _resolved.sql
SELECT data_flow_id, data_flow_group, 'parquet' AS source_format, raw_table_path AS source_path,
       MAP {} AS reader_options, NULL AS source_schema,
       'parquet' AS target_format, intg_database AS target_database, intg_table AS target_table, intg_table_path AS target_path,
       list_filter(list_transform(string_split(coalesce(intg_partition_columns, ''), ','), lambda s: trim(s)), lambda s: s <> '') AS partition_columns,
       intg_cdc_apply_changes AS cdc_apply_changes
FROM clean
