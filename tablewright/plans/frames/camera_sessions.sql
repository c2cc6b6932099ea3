-- Sessions of each camera: frames at most 10 seconds apart, without those that came more than 15 minutes late.
WITH f AS (SELECT DISTINCT ON (msg_id) * FROM frame_feed ORDER BY msg_id),
s AS (SELECT *, max(sent_at) OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM f),
g AS (SELECT *, coalesce(sent_at > lag(sent_at) OVER (PARTITION BY client_id ORDER BY sent_at, msg_id) + INTERVAL 10 SECOND, true) AS starts
      FROM s WHERE seen IS NULL OR sent_at >= seen - INTERVAL 15 MINUTE),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY sent_at, msg_id) AS session FROM g)
SELECT client_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS frames,
       count(*) FILTER (len(faces) > 0) AS frames_with_faces
FROM n GROUP BY client_id, session
