-- Earliest frame per client and 200 ms slot, after dropping frames more than
-- 15 minutes older than the newest frame received before them.
WITH f AS (SELECT DISTINCT ON (msg_id) * FROM frame_feed ORDER BY msg_id),
s AS (SELECT *, max(sent_at) OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM f),
k AS (SELECT *, floor(epoch_us(sent_at) / 200000) AS slot FROM s WHERE seen IS NULL OR sent_at >= seen - INTERVAL 15 MINUTE)
SELECT client_id, make_timestamp(CAST(slot * 200000 AS BIGINT)) AS slot_start,
       arg_min(msg_id, (sent_at, msg_id)) AS msg_id, min(sent_at) AS sent_at
FROM k GROUP BY client_id, slot
