-- Orders that aren't cancelled and had no successful payment within 24 hours, judged at the time of the newest order.
SELECT order_id, user_id, total_amount, order_date + INTERVAL 24 HOUR AS overdue_at
FROM shop_orders o
WHERE order_status <> 'cancelled' AND order_date + INTERVAL 24 HOUR <= (SELECT max(order_date) FROM shop_orders)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND payment_status = 'success'
                  AND paid_at <= o.order_date + INTERVAL 24 HOUR)
