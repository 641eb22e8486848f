-- @include _changes.sql
, o AS (SELECT *, lead(operation_date) OVER (PARTITION BY data_flow_id, id ORDER BY operation_date, modified_at, file_id, line_no) AS valid_to FROM changes)
SELECT data_flow_id, id, operation_date AS valid_from, valid_to, firstname, lastname, email, address, valid_to IS NULL AS is_current
FROM o WHERE operation <> 'DELETE'
