WITH spent AS (
  SELECT user_id, sum(total_amount)::DECIMAL(14,2) AS lifetime_value FROM shop_orders
  WHERE order_status <> 'cancelled' GROUP BY user_id HAVING sum(total_amount) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER w AS value_rank, sum(lifetime_value) OVER w AS running, count(*) OVER () AS n, sum(lifetime_value) OVER () AS total
  FROM spent WINDOW w AS (ORDER BY lifetime_value DESC, user_id)
)
SELECT user_id, lifetime_value, value_rank, (1 + 10 * (value_rank - 1) // n)::INTEGER AS segment,
  running::DOUBLE / nullif(total::DOUBLE, 0) * 100 AS cumulative_pct
FROM ranked
