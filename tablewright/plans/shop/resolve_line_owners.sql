-- Each distinct line with its order's status, user and that user's email.
SELECT l.order_item_id, l.order_id, o.order_status, o.user_id, u.email
FROM (SELECT DISTINCT order_item_id, order_id FROM order_lines) l
LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_users u ON u.user_id = o.user_id
