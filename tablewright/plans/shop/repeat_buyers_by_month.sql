-- First orders by month, and how many of these users have another order within 30 days.
WITH o AS (SELECT * FROM shop_orders WHERE order_status <> 'cancelled' AND order_date IS NOT NULL),
f AS (SELECT DISTINCT ON (user_id) user_id, order_id, order_date FROM o ORDER BY user_id, order_date, order_id)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS new_buyers,
       count(*) FILTER (EXISTS (SELECT 1 FROM o WHERE o.user_id = f.user_id AND o.order_id <> f.order_id
                                AND o.order_date <= f.order_date + INTERVAL 720 HOUR)) AS repeat_buyers
FROM f GROUP BY ALL
