WITH r AS (
  SELECT f.data_flow_id, c.line FROM change_lines c JOIN landed_files f USING (file_id)
  WHERE trim(c.line) <> '' AND json_valid(c.line) AND json_type(c.line) = 'OBJECT'),
k AS (
  SELECT data_flow_id, json_type(line, '$.operation_date') AS t,
         CASE WHEN json_type(line, '$.operation_date') = 'VARCHAR'
              THEN try_strptime(json_extract_string(line, '$.operation_date'), '%d-%m-%Y %H:%M:%S') END AS ts
  FROM r)
SELECT data_flow_id, count(*) AS records,
       count(*) FILTER (WHERE t = 'VARCHAR' AND ts IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE t IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AS numeric,
       count(*) FILTER (WHERE t = 'VARCHAR' AND ts IS NULL) AS unparsed_text,
       count(*) FILTER (WHERE t IS NULL OR t = 'NULL') AS missing,
       min(ts) AS min_date, max(ts) AS max_date
FROM k GROUP BY 1
