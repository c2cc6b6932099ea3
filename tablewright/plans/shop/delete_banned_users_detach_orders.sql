-- Orders with the user reference cleared where it pointed to a banned user.
SELECT o.order_id,
       CASE WHEN b.user_id IS NOT NULL THEN NULL ELSE o.user_id END AS user_id,
       b.user_id IS NOT NULL AS detached
FROM shop_orders o LEFT JOIN (SELECT DISTINCT user_id FROM shop_users WHERE status = 'banned') b ON b.user_id = o.user_id
