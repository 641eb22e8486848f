-- @include _changes.sql
, k AS (SELECT data_flow_id, id, count(*) AS approx_changes FROM changes_all GROUP BY 1, 2),
t AS (SELECT data_flow_id, sum(approx_changes) AS total FROM k GROUP BY 1)
SELECT k.data_flow_id, k.id, k.approx_changes FROM k JOIN t USING (data_flow_id) WHERE k.approx_changes >= 0.01 * t.total
