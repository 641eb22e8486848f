WITH l AS (
  SELECT f.data_flow_id, c.line, c.file_id, c.line_no, f.modified_at
  FROM change_lines c JOIN landed_files f USING (file_id)
  WHERE trim(c.line) <> '' AND json_valid(c.line) AND json_type(c.line) = 'OBJECT'),
p AS (
  SELECT *, upper(trim(json_extract_string(line, '$.operation'))) AS operation,
         try_strptime(json_extract_string(line, '$.operation_date'), '%d-%m-%Y %H:%M:%S') AS operation_date,
         json_extract_string(line, '$.id') AS id,
         CASE WHEN json_type(line, '$.firstname') = 'VARCHAR' THEN json_extract_string(line, '$.firstname') END AS firstname,
         CASE WHEN json_type(line, '$.lastname') = 'VARCHAR' THEN json_extract_string(line, '$.lastname') END AS lastname,
         CASE WHEN json_type(line, '$.email') = 'VARCHAR' THEN json_extract_string(line, '$.email') END AS email,
         CASE WHEN json_type(line, '$.address') = 'VARCHAR' THEN json_extract_string(line, '$.address') END AS address
  FROM l
  WHERE json_type(line, '$.id') = 'VARCHAR' AND json_type(line, '$.operation') = 'VARCHAR'
    AND json_type(line, '$.operation_date') = 'VARCHAR'),
changes_all AS (SELECT * FROM p WHERE operation IN ('INSERT','UPDATE','DELETE') AND operation_date IS NOT NULL),
changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_flow_id, line ORDER BY modified_at, file_id, line_no) AS rn FROM changes_all)
  WHERE rn = 1)
