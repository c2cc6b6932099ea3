-- Rows copied per shop table.
SELECT 'shop_users' AS table_name, count(*) AS rows_written FROM shop_users
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'payments', count(*) FROM payments
