-- Padded, clamped face boxes of each distinct message.
WITH f AS (SELECT DISTINCT ON (msg_id) * FROM frame_feed ORDER BY msg_id),
b AS (SELECT msg_id, width, height, unnest(range(len(faces))) AS pos, unnest(faces) AS b FROM f),
p AS (SELECT *, CAST(floor(0.1 * least(b.w, b.h)) AS INTEGER) AS pad FROM b)
SELECT msg_id, CAST(pos AS INTEGER) AS box_pos,
       greatest(0, b.x - pad) AS x, greatest(0, b.y - pad) AS y,
       least(width, b.x + b.w + pad) - greatest(0, b.x - pad) AS w,
       least(height, b.y + b.h + pad) - greatest(0, b.y - pad) AS h
FROM p
