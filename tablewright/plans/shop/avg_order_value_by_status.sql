-- Mean stored order total per order status.
SELECT 'avg_order_value' AS query_name, order_status AS result_key,
       CAST(round(CAST(avg(total_amount) AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS metric_value
FROM shop_orders GROUP BY order_status
