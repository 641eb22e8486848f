WITH l AS (
  SELECT f.data_flow_id, c.line, c.file_id, c.line_no, f.modified_at
  FROM change_lines c JOIN landed_files f USING (file_id) WHERE trim(c.line) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY data_flow_id, line ORDER BY modified_at, file_id, line_no) AS rn,
             count(*) OVER (PARTITION BY data_flow_id, line) AS copies FROM l)
SELECT data_flow_id, sha256(line) AS line_sha256, copies, file_id AS first_file_id, line_no AS first_line_no
FROM r WHERE rn = 1 AND copies > 1
