-- Frames that arrived after a frame sent later by the same camera.
WITH f AS (SELECT DISTINCT ON (msg_id) msg_id, client_id, sent_at, received_at FROM frame_feed),
d AS (SELECT a.msg_id, a.client_id, epoch_us(any_value(a.received_at)) - epoch_us(min(b.received_at)) AS delay
      FROM f a LEFT JOIN f b ON a.client_id = b.client_id AND b.sent_at > a.sent_at GROUP BY a.msg_id, a.client_id)
SELECT client_id, count(*) AS frames, count(*) FILTER (delay > 0) AS late_frames,
       count(*) FILTER (delay > 0) / count(*) AS late_share, max(delay) FILTER (delay > 0) / 1000000 AS max_delay_seconds
FROM d GROUP BY client_id
