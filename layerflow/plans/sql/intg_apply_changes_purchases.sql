WITH p AS (SELECT f.data_flow_id, u.* FROM purchases u JOIN landed_files f USING (file_id)),
w AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS k FROM p)
SELECT data_flow_id, purchase_id, cus_id, channel, currency, amount, status, purchased_at, updated_at, lines, coupon, note
FROM w WHERE k = 1 AND coalesce(is_deleted, false) = false
