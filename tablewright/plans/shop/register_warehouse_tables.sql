-- Tables of the shop warehouse database with their row counts.
SELECT 'shop' AS database_name, 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'shop', 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop', 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop', 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'shop', 'payments', count(*) FROM payments
