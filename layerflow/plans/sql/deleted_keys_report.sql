-- @include _changes.sql
, w AS (SELECT *, row_number() OVER (PARTITION BY data_flow_id, id ORDER BY operation_date DESC, modified_at DESC, file_id DESC, line_no DESC) AS k FROM changes),
d AS (SELECT data_flow_id, id, operation_date AS deleted_at, modified_at AS dm, file_id AS df, line_no AS dl FROM w WHERE k = 1 AND operation = 'DELETE')
SELECT d.data_flow_id, d.id, d.deleted_at, count(*) AS changes,
       count(*) FILTER (WHERE (c.modified_at, c.file_id, c.line_no) > (d.dm, d.df, d.dl) AND c.operation_date < d.deleted_at) AS ignored_after_delete
FROM d JOIN changes c USING (data_flow_id, id) GROUP BY 1, 2, 3
