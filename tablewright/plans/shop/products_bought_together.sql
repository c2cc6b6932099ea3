WITH basket AS (
  SELECT DISTINCT order_id, product_id FROM order_lines JOIN shop_orders USING (order_id)
  WHERE order_status IN ('paid', 'shipped')
),
sold AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
  orders_together * (SELECT count(DISTINCT order_id) FROM basket)::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b
