-- @include _changes.sql
SELECT data_flow_id, file_id, count(*) AS changes,
       count(*) FILTER (WHERE operation_date < modified_at - INTERVAL 24 HOURS) AS late
FROM changes_all GROUP BY 1, 2 HAVING count(*) FILTER (WHERE operation_date < modified_at - INTERVAL 24 HOURS) > 0
