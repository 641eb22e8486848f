SELECT data_flow_id, count(*) AS entries FROM flow_entries GROUP BY data_flow_id HAVING count(*) > 1
