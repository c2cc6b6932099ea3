-- Dead-letter records of messages that fail to decode.
WITH f AS (SELECT DISTINCT ON (msg_id) * FROM frame_feed ORDER BY msg_id),
d AS (
    SELECT *, CASE WHEN contains(payload, ',') THEN substr(payload, instr(payload, ',') + 1) ELSE payload END AS body FROM f
), v AS (
    SELECT *, coalesce(regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'), false) AS valid FROM d
), h AS (
    SELECT *, CASE WHEN valid THEN hex(from_base64(body)) END AS hx,
           CASE WHEN valid THEN octet_length(from_base64(body)) END AS nb FROM v
), t AS (
    SELECT *, CASE WHEN starts_with(hx, 'FFD8FF') THEN 'jpeg'
                   WHEN starts_with(hx, '89504E470D0A1A0A') THEN 'png'
                   WHEN starts_with(hx, '52494646') AND substr(hx, 17, 8) = '57454250' THEN 'webp' END AS kind FROM h
), r AS (
    SELECT *, CASE WHEN payload IS NULL OR payload = '' THEN 'empty_payload'
                   WHEN NOT valid THEN 'bad_base64'
                   WHEN kind IS NULL THEN 'unsupported_type' END AS reason FROM t
)
SELECT msg_id, client_id, frame_no, received_at, reason FROM r WHERE reason IS NOT NULL
