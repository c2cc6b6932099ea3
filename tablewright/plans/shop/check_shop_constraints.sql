-- Violations per declared rule of the shop tables.
SELECT 'shop_users' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT user_id) AS violations FROM shop_users
UNION ALL SELECT 'shop_users', 'not_null_email', count(*) FILTER (WHERE email IS NULL) FROM shop_users
UNION ALL SELECT 'shop_users', 'not_null_password_hash', count(*) FILTER (WHERE password_hash IS NULL) FROM shop_users
UNION ALL SELECT 'shop_users', 'email_unique', count(lower(trim(email))) - count(DISTINCT lower(trim(email))) FROM shop_users
UNION ALL SELECT 'shop_users', 'enum_status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive', 'banned')) FROM shop_users
UNION ALL SELECT 'shop_products', 'primary_key', count(*) - count(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null_name', count(*) FILTER (WHERE name IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null_price', count(*) FILTER (WHERE price IS NULL) FROM shop_products
UNION ALL SELECT 'shop_orders', 'primary_key', count(*) - count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'enum_status', count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'paid', 'shipped', 'cancelled')) FROM shop_orders
UNION ALL SELECT 'order_lines', 'primary_key', count(*) - count(DISTINCT order_item_id) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null_order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null_unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
UNION ALL SELECT 'payments', 'primary_key', count(*) - count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'payments', 'not_null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'enum_status', count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('success', 'failed', 'pending')) FROM payments
UNION ALL SELECT 'shop_orders', 'fk_user', count(*) FROM shop_orders o WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
UNION ALL SELECT 'order_lines', 'fk_order', count(*) FROM order_lines l WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'payments', 'fk_order', count(*) FROM payments p WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'order_lines', 'fk_product', count(*) FROM order_lines l WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
