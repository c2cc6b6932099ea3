-- The ten users with the largest non-cancelled spend.
SELECT user_id,
       CAST(count(*) AS INTEGER) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_spent,
       max(order_date) AS last_order_at,
       DATE '2025-01-01' AS snapshot_date
FROM shop_orders
WHERE order_status <> 'cancelled'
GROUP BY user_id
ORDER BY total_spent DESC NULLS LAST, user_id
LIMIT 10
