-- @include _resolved.sql
SELECT entry_no, env, data_flow_id, source_path, raw_database, raw_table, raw_table_path, intg_database, intg_table, intg_table_path
FROM resolved
