-- @include _resolved.sql
, specs AS (
  SELECT 'raw' AS layer, data_flow_id, source_path, raw_table_path AS target_path, raw_database AS target_database, raw_table AS target_table FROM clean
  UNION ALL SELECT 'intg', data_flow_id, raw_table_path, intg_table_path, intg_database, intg_table FROM clean),
edges AS (
  SELECT b.layer, b.data_flow_id, a.layer AS up_layer, a.data_flow_id AS up_id
  FROM specs b JOIN specs a
    ON b.source_path = a.target_path OR starts_with(b.source_path, rtrim(a.target_path, '/') || '/')),
origins AS (
  SELECT s.data_flow_id, f.source_details.source_database AS source_database, f.source_details.source_table AS source_table
  FROM specs s JOIN clean c USING (data_flow_id) JOIN flow_entries f USING (entry_no)
  WHERE s.layer = 'raw' AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.layer = 'raw' AND e.data_flow_id = s.data_flow_id)),
ways AS (
  WITH RECURSIVE w(layer, data_flow_id, origin_flow_id, hops) AS (
    SELECT 'raw', data_flow_id, data_flow_id, 1 FROM origins
    UNION
    SELECT e.layer, e.data_flow_id, w.origin_flow_id, w.hops + 1
    FROM w JOIN edges e ON e.up_layer = w.layer AND e.up_id = w.data_flow_id WHERE w.hops < 200)
  SELECT layer, data_flow_id, origin_flow_id, min(hops) AS hops FROM w GROUP BY 1, 2, 3)
SELECT w.layer, w.data_flow_id, s.target_database, s.target_table, w.origin_flow_id, o.source_database, o.source_table, CAST(w.hops AS INTEGER) AS hops
FROM ways w JOIN specs s USING (layer, data_flow_id) JOIN origins o ON o.data_flow_id = w.origin_flow_id
