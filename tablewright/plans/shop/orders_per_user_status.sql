-- Orders and ordering users per account status.
SELECT u.status, count(*) AS order_count, count(DISTINCT o.user_id) AS user_count
FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id GROUP BY u.status
