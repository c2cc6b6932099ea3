-- Failed attempts of each order before its first success, and the delay from the first of them.
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments WHERE payment_status IN ('success', 'failed') AND paid_at IS NOT NULL),
a AS (SELECT *, count(*) FILTER (payment_status = 'success') OVER (
        PARTITION BY order_id ORDER BY paid_at, payment_id ROWS UNBOUNDED PRECEDING) AS wins FROM p),
r AS (SELECT order_id, CAST(count(*) FILTER (wins = 0) AS INT) AS failed_attempts,
        min(paid_at) FILTER (wins > 0 AND payment_status = 'success') AS first_success_at,
        min(paid_at) FILTER (wins = 0) AS first_failure_at FROM a GROUP BY order_id)
SELECT order_id, order_status, failed_attempts, first_success_at,
       (epoch_us(first_success_at) - epoch_us(first_failure_at)) // 1000000 AS retry_delay_seconds
FROM shop_orders JOIN r USING (order_id)
