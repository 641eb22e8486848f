WITH p AS (SELECT f.data_flow_id, u.* FROM purchases u JOIN landed_files f USING (file_id)),
c AS (
  SELECT data_flow_id, column_name, value FROM p
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    CAST(purchase_id AS VARCHAR) AS purchase_id, cus_id, channel, currency, CAST(amount AS VARCHAR) AS amount, status,
    CAST(is_deleted AS VARCHAR) AS is_deleted, CAST(purchased_at AS VARCHAR) AS purchased_at,
    CAST(updated_at AS VARCHAR) AS updated_at, note)))
SELECT data_flow_id, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values
FROM c GROUP BY 1, 2
