-- Users meeting status = 'banned' and those whose status really changes to 'inactive'.
SELECT count(*) FILTER (WHERE status = 'banned') AS matched,
       count(*) FILTER (WHERE status = 'banned' AND status IS DISTINCT FROM 'inactive') AS changed
FROM shop_users
