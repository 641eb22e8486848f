-- @include _changes.sql
SELECT data_flow_id, count(DISTINCT id) AS approx_ids FROM changes_all GROUP BY 1
