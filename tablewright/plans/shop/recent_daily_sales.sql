-- The ten latest days of the daily sales summary.
SELECT CAST(order_date AS DATE) AS sales_date,
       CAST(count(*) AS INTEGER) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_revenue,
       CAST(round(CAST(avg(total_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS avg_order_value
FROM shop_orders
WHERE order_status IN ('paid', 'shipped')
GROUP BY 1
ORDER BY sales_date DESC
LIMIT 10
