SELECT * EXCLUDE (delivery_id, line_no) FROM update_text WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
