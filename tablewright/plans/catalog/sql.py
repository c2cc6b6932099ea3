"""Reference SQL (DuckDB dialect) for the catalogue jobs, over ``product_pages``.

``CATALOG_VIEWS`` flattens the paged feed the same way the jobs do: one product
per id (the copy fetched first), a flat product table, and one row per review.
Each constant appends the query that states one job's result.
"""

from tablewright.plans.catalog.products import NUMERIC_COLUMNS
from tablewright.sources.catalog_feed import FLAT_COLUMNS

CATALOG_VIEWS = """
WITH items AS (
    SELECT feed_id, page_no, unnest(products) AS p, unnest(range(len(products))) AS pos
    FROM product_pages
), ranked AS (
    SELECT p, row_number() OVER (PARTITION BY p.id ORDER BY feed_id, page_no, pos) AS rn
    FROM items WHERE p.id IS NOT NULL
), products AS (
    SELECT p FROM ranked WHERE rn = 1
), flat AS (
    SELECT p.id AS id, p.title AS title, p.description AS description, p.category AS category,
           p.price AS price, p.discountPercentage AS discountPercentage, p.rating AS rating,
           p.stock AS stock, p.brand AS brand, p.sku AS sku, p.weight AS weight,
           p.warrantyInformation AS warrantyInformation, p.shippingInformation AS shippingInformation,
           p.availabilityStatus AS availabilityStatus, p.returnPolicy AS returnPolicy,
           p.minimumOrderQuantity AS minimumOrderQuantity,
           p.dimensions.width AS dimensions_width, p.dimensions.height AS dimensions_height,
           p.dimensions.depth AS dimensions_depth,
           p.meta.createdAt AS meta_createdAt, p.meta.updatedAt AS meta_updatedAt,
           p.meta.barcode AS meta_barcode, p.meta.qrCode AS meta_qrCode,
           coalesce(array_to_string(p.tags, ', '), '') AS tags,
           coalesce(array_to_string(p.images, ', '), '') AS images,
           p.thumbnail AS thumbnail
    FROM products
), exploded AS (
    SELECT p.id AS product_id, unnest(range(coalesce(len(p.reviews), 0))) AS review_pos,
           unnest(p.reviews) AS r
    FROM products
), review_rows AS (
    SELECT product_id, CAST(review_pos AS INTEGER) AS review_pos, r.rating AS rating,
           r."comment" AS "comment", r."date" AS "date", r.reviewerName AS reviewerName,
           r.reviewerEmail AS reviewerEmail
    FROM exploded
), enriched AS (
    SELECT rv.*, f.title, f.category, f.brand, f.price, f.rating AS product_rating,
           f.returnPolicy, f.warrantyInformation
    FROM review_rows rv JOIN flat f ON f.id = rv.product_id
), timed AS (
    SELECT *, timezone('UTC', TRY_CAST("date" AS TIMESTAMPTZ)) AS ts FROM review_rows
), segmented AS (
    SELECT *,
           CASE WHEN price > 0 AND price <= 20 THEN 'Budget'
                WHEN price > 20 AND price <= 50 THEN 'Mid-range'
                WHEN price > 50 AND price <= 100 THEN 'Premium'
                WHEN price > 100 THEN 'Luxury' END AS price_segment,
           CASE WHEN discountPercentage > 0 AND discountPercentage <= 5 THEN '0-5%'
                WHEN discountPercentage > 5 AND discountPercentage <= 10 THEN '5-10%'
                WHEN discountPercentage > 10 AND discountPercentage <= 15 THEN '10-15%'
                WHEN discountPercentage > 15 AND discountPercentage <= 20 THEN '15-20%'
                WHEN discountPercentage > 20 THEN '20%+' END AS discount_bin
    FROM flat
), negative AS (
    SELECT *, coalesce(
        contains(lower("comment"), 'not') OR contains(lower("comment"), 'bad')
        OR contains(lower("comment"), 'poor') OR contains(lower("comment"), 'terrible')
        OR contains(lower("comment"), 'awful') OR contains(lower("comment"), 'worst')
        OR contains(lower("comment"), 'disappointing') OR contains(lower("comment"), 'waste')
        OR contains(lower("comment"), 'useless'), false) AS is_negative
    FROM enriched
)
"""

FLATTEN_CATALOG_PRODUCTS = CATALOG_VIEWS + "SELECT * FROM flat"

EXPLODE_CATALOG_REVIEWS = CATALOG_VIEWS + "SELECT * FROM review_rows"

CATALOG_INGEST = CATALOG_VIEWS + """
SELECT 'products' AS output_name, count(*) AS rows_written FROM flat
UNION ALL SELECT 'reviews', count(*) FROM review_rows
"""

CATALOG_NULL_PROFILE = CATALOG_VIEWS + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM flat"
    for c in FLAT_COLUMNS
)

CATALOG_DESCRIBE_NUMERIC = CATALOG_VIEWS + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS n, avg("{c}") AS mean,
       CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}") END AS std, CAST(min("{c}") AS DOUBLE) AS min,
       quantile_cont("{c}", 0.25) AS p25, quantile_cont("{c}", 0.5) AS p50,
       quantile_cont("{c}", 0.75) AS p75, CAST(max("{c}") AS DOUBLE) AS max FROM flat"""
    for c in NUMERIC_COLUMNS
)

CATALOG_CORRELATIONS = CATALOG_VIEWS + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS x, '{b}' AS y,
       CASE WHEN count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) >= 2
            THEN corr(CAST("{b}" AS DOUBLE), CAST("{a}" AS DOUBLE)) END AS corr,
       count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) AS n FROM flat"""
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

PRICE_RATING_TREND = CATALOG_VIEWS + """
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(rating, price) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(rating, price) END AS intercept,
       count(*) AS n
FROM flat WHERE price IS NOT NULL AND rating IS NOT NULL
"""

PRICE_HISTOGRAM = CATALOG_VIEWS + """
, s AS (SELECT min(price) AS lo, max(price) AS hi FROM flat WHERE price IS NOT NULL)
, b AS (
    SELECT CASE WHEN hi = lo THEN 1
                ELSE CAST(least(floor((price - lo) / ((hi - lo) / 30)) + 1, 30) AS INTEGER) END AS bin
    FROM flat, s WHERE price IS NOT NULL
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       lo + (g.bin - 1) * ((hi - lo) / 30) AS bin_low,
       lo + g.bin * ((hi - lo) / 30) AS bin_high,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(1, 31) g(bin), s
"""

PRICE_BOX_STATS = CATALOG_VIEWS + """
, top AS (
    SELECT category FROM flat WHERE category IS NOT NULL
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 8
), pr AS (
    SELECT category, price FROM flat
    WHERE price IS NOT NULL AND category IN (SELECT category FROM top)
), q AS (
    SELECT category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM pr GROUP BY category
)
SELECT q.category, q1, median, q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM pr JOIN q USING (category)
GROUP BY q.category, q1, median, q3
"""

RATING_DENSITY = CATALOG_VIEWS + """
, v AS (SELECT rating FROM flat WHERE rating IS NOT NULL)
, st AS (SELECT count(*) AS n, stddev_samp(rating) AS s FROM v)
, bw AS (SELECT n, s, s * pow(n, -0.2) AS h FROM st)
, grid AS (SELECT CAST(i * 0.05 AS DOUBLE) AS x FROM range(0, 101) t(i))
SELECT grid.x,
       CASE WHEN bw.n >= 2 AND bw.s > 0 THEN
         (SELECT sum(exp(-0.5 * pow((grid.x - v.rating) / bw.h, 2))) FROM v)
         / (bw.n * bw.h * sqrt(2 * pi())) END AS density
FROM grid, bw
"""

MONTHLY_REVIEW_TREND = CATALOG_VIEWS + """
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS review_count, avg(rating) AS mean_rating
FROM timed WHERE ts IS NOT NULL GROUP BY 1
"""

CUMULATIVE_REVIEWS = CATALOG_VIEWS + """
, daily AS (SELECT CAST(ts AS DATE) AS review_date, count(*) AS daily_count
            FROM timed WHERE ts IS NOT NULL GROUP BY 1)
SELECT review_date, daily_count,
       CAST(sum(daily_count) OVER (ORDER BY review_date) AS BIGINT) AS cumulative_count
FROM daily
"""

TOP_CATEGORY_PRODUCTS = CATALOG_VIEWS + """
, top AS (SELECT category FROM flat WHERE category IS NOT NULL
          GROUP BY category ORDER BY count(*) DESC, category LIMIT 8)
SELECT id, category, price, rating, stock FROM flat WHERE category IN (SELECT category FROM top)
"""

NEGATIVE_REVIEW_FLAGS = CATALOG_VIEWS + """
SELECT product_id, count(*) AS review_count, count(*) FILTER (WHERE is_negative) AS negative_count,
       100.0 * count(*) FILTER (WHERE is_negative) / count(*) AS negative_pct
FROM negative GROUP BY product_id
"""

CATEGORY_SHARE = CATALOG_VIEWS + """
SELECT category, count(*) AS product_count,
       100.0 * count(*) / (SELECT count(*) FROM flat WHERE category IS NOT NULL) AS share_pct
FROM flat WHERE category IS NOT NULL GROUP BY category
"""

PRICE_BY_CATEGORY = CATALOG_VIEWS + """
SELECT category, avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price, avg(discountPercentage) AS mean_discount,
       CAST(sum(stock) AS BIGINT) AS total_stock
FROM flat WHERE category IS NOT NULL GROUP BY category
"""

REVIEWS_PER_PRODUCT = CATALOG_VIEWS + """
SELECT product_id, count(rating) AS rating_count, avg(rating) AS mean_rating,
       CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END AS std_rating,
       count("comment") AS comment_count
FROM review_rows GROUP BY product_id
"""

_COMPARISON = """
, cmp AS (
    SELECT product_id, any_value(product_rating) AS product_rating,
           avg(rating) AS mean_review_rating, any_value(price) AS price, any_value(title) AS title
    FROM enriched GROUP BY product_id
    HAVING avg(rating) IS NOT NULL AND any_value(product_rating) IS NOT NULL
), diffs AS (
    SELECT *, round_even(product_rating - mean_review_rating, 2) AS rating_diff FROM cmp
)
"""

RATING_COMPARISON = CATALOG_VIEWS + _COMPARISON + """
SELECT product_id, product_rating, mean_review_rating, rating_diff, price FROM diffs
"""

RATING_DISCREPANCIES = CATALOG_VIEWS + _COMPARISON + """
, big AS (SELECT * FROM diffs WHERE abs(rating_diff) > 1)
SELECT product_id, title, product_rating, mean_review_rating, rating_diff FROM big
WHERE rating_diff >= (SELECT min(rating_diff) FROM (SELECT rating_diff FROM big ORDER BY rating_diff DESC LIMIT 5))
"""

CATEGORY_PERFORMANCE = CATALOG_VIEWS + """
, per AS (
    SELECT category, avg(rating) AS avg_review_rating, avg(price) AS avg_price, count(*) AS review_count
    FROM enriched WHERE category IS NOT NULL GROUP BY category
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_review_rating DESC NULLS LAST, category) AS INTEGER) AS rating_rank
FROM per
"""

BRAND_PERFORMANCE = CATALOG_VIEWS + """
SELECT brand, avg(rating) AS avg_rating, count(rating) AS review_count, avg(price) AS avg_price
FROM enriched WHERE brand IS NOT NULL GROUP BY brand
"""

TOP_BRANDS_BY_RATING = CATALOG_VIEWS + """
SELECT brand, avg(rating) AS avg_rating, count(rating) AS review_count, avg(price) AS avg_price
FROM enriched WHERE brand IS NOT NULL GROUP BY brand HAVING count(rating) >= 5
ORDER BY avg_rating DESC NULLS LAST, brand LIMIT 10
"""

MOST_REVIEWED_PRODUCTS = CATALOG_VIEWS + """
SELECT product_id, any_value(title) AS title, count(*) AS review_count
FROM enriched GROUP BY product_id ORDER BY review_count DESC, product_id LIMIT 10
"""

PRICE_SEGMENTS = CATALOG_VIEWS + """
, per AS (
    SELECT price_segment, avg(rating) AS mean_rating, sum(stock) AS total_stock, count(*) AS product_count
    FROM segmented WHERE price_segment IS NOT NULL GROUP BY price_segment
)
SELECT s.price_segment, per.mean_rating, CAST(coalesce(per.total_stock, 0) AS BIGINT) AS total_stock,
       CAST(coalesce(per.product_count, 0) AS BIGINT) AS product_count
FROM (VALUES ('Budget'), ('Mid-range'), ('Premium'), ('Luxury')) s(price_segment)
LEFT JOIN per USING (price_segment)
"""

POLICY_IMPACT = CATALOG_VIEWS + """
SELECT 'returnPolicy' AS dimension, returnPolicy AS value, avg(rating) AS avg_rating,
       count(DISTINCT product_id) AS product_count
FROM enriched WHERE returnPolicy IS NOT NULL GROUP BY returnPolicy
UNION ALL
SELECT 'warrantyInformation', warrantyInformation, avg(rating), count(DISTINCT product_id)
FROM enriched WHERE warrantyInformation IS NOT NULL GROUP BY warrantyInformation
"""

STOCK_BY_CATEGORY = CATALOG_VIEWS + """
SELECT category, CAST(sum(stock) AS BIGINT) AS total_stock FROM flat WHERE category IS NOT NULL
GROUP BY category ORDER BY total_stock DESC NULLS LAST, category LIMIT 10
"""

MOST_NEGATIVE_PRODUCTS = CATALOG_VIEWS + """
SELECT title, count(*) AS negative_reviews FROM negative WHERE is_negative
GROUP BY title ORDER BY negative_reviews DESC, title NULLS LAST LIMIT 5
"""

CATEGORY_SEGMENT_RATING = CATALOG_VIEWS + """
, cats AS (SELECT DISTINCT category FROM flat WHERE category IS NOT NULL)
, segs AS (SELECT * FROM (VALUES ('Budget'), ('Mid-range'), ('Premium'), ('Luxury')) s(price_segment))
, cells AS (SELECT category, price_segment, avg(rating) AS mean_rating FROM segmented
            WHERE category IS NOT NULL AND price_segment IS NOT NULL GROUP BY 1, 2)
SELECT cats.category, segs.price_segment, coalesce(cells.mean_rating, 0.0) AS mean_rating
FROM cats CROSS JOIN segs LEFT JOIN cells
  ON cells.category = cats.category AND cells.price_segment = segs.price_segment
"""

STOCK_AVAILABILITY_MATRIX = CATALOG_VIEWS + """
, cats AS (SELECT DISTINCT category FROM flat WHERE category IS NOT NULL)
, sts AS (SELECT DISTINCT availabilityStatus FROM flat WHERE availabilityStatus IS NOT NULL)
, cells AS (SELECT category, availabilityStatus, sum(stock) AS stock FROM flat
            WHERE category IS NOT NULL AND availabilityStatus IS NOT NULL GROUP BY 1, 2)
SELECT cats.category, sts.availabilityStatus, CAST(coalesce(cells.stock, 0) AS BIGINT) AS stock
FROM cats CROSS JOIN sts LEFT JOIN cells
  ON cells.category = cats.category AND cells.availabilityStatus = sts.availabilityStatus
"""

POLICY_WARRANTY_MATRIX = CATALOG_VIEWS + """
, both_set AS (SELECT * FROM enriched WHERE returnPolicy IS NOT NULL AND warrantyInformation IS NOT NULL)
, rp AS (SELECT DISTINCT returnPolicy FROM both_set)
, wi AS (SELECT DISTINCT warrantyInformation FROM both_set)
, cells AS (SELECT returnPolicy, warrantyInformation, avg(rating) AS mean_rating FROM both_set GROUP BY 1, 2)
, grid AS (
    SELECT rp.returnPolicy, wi.warrantyInformation, coalesce(cells.mean_rating, 0.0) AS mean_rating
    FROM rp CROSS JOIN wi LEFT JOIN cells
      ON cells.returnPolicy = rp.returnPolicy AND cells.warrantyInformation = wi.warrantyInformation
), top AS (
    SELECT warrantyInformation FROM grid GROUP BY warrantyInformation
    ORDER BY avg(mean_rating) DESC, warrantyInformation LIMIT 5
)
SELECT * FROM grid WHERE warrantyInformation IN (SELECT warrantyInformation FROM top)
"""

VOLUME_BY_CATEGORY = CATALOG_VIEWS + """
SELECT category, avg(dimensions_width * dimensions_height * dimensions_depth) AS mean_volume,
       avg(price) AS mean_price, avg(weight) AS mean_weight
FROM flat WHERE category IS NOT NULL GROUP BY category
"""

REVIEW_ACTIVITY_HEATMAP = CATALOG_VIEWS + """
, counts AS (SELECT CAST(isodow(ts) AS INTEGER) AS weekday_no, CAST(hour(ts) AS INTEGER) AS hour,
                    count(*) AS review_count FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2)
, cells AS (SELECT CAST(d AS INTEGER) AS weekday_no, CAST(h AS INTEGER) AS hour
            FROM range(1, 8) a(d), range(0, 24) b(h))
SELECT cells.weekday_no,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][cells.weekday_no] AS weekday,
       cells.hour, coalesce(counts.review_count, 0) AS review_count
FROM cells LEFT JOIN counts USING (weekday_no, hour)
"""

TOP_REVIEWERS = CATALOG_VIEWS + """
SELECT reviewerName, count(*) AS review_count, avg(rating) AS mean_rating
FROM review_rows WHERE reviewerName IS NOT NULL GROUP BY reviewerName HAVING count(*) >= 3
ORDER BY review_count DESC, reviewerName LIMIT 10
"""

STOCK_LEVELS = CATALOG_VIEWS + """
SELECT id, price, discountPercentage, stock,
       CASE WHEN stock > 0 AND stock <= 20 THEN 'Critical' WHEN stock > 20 AND stock <= 50 THEN 'Low'
            WHEN stock > 50 AND stock <= 100 THEN 'Medium' WHEN stock > 100 THEN 'High' END AS stock_level
FROM flat
"""

DISCOUNT_SEGMENT_RATING = CATALOG_VIEWS + """
, bins AS (SELECT * FROM (VALUES ('0-5%'), ('5-10%'), ('10-15%'), ('15-20%'), ('20%+')) b(discount_bin))
, segs AS (SELECT * FROM (VALUES ('Budget'), ('Mid-range'), ('Premium'), ('Luxury')) s(price_segment))
, cells AS (SELECT discount_bin, price_segment, avg(rating) AS mean_rating FROM segmented
            WHERE discount_bin IS NOT NULL AND price_segment IS NOT NULL GROUP BY 1, 2)
SELECT bins.discount_bin, segs.price_segment, cells.mean_rating
FROM bins CROSS JOIN segs LEFT JOIN cells
  ON cells.discount_bin = bins.discount_bin AND cells.price_segment = segs.price_segment
"""

REVENUE_POTENTIAL = CATALOG_VIEWS + """
SELECT category, sum(price * stock) / 1000 AS potential_k,
       sum(price * stock * (1 - discountPercentage / 100)) / 1000 AS discounted_k
FROM flat WHERE category IS NOT NULL GROUP BY category
ORDER BY potential_k DESC NULLS LAST, category LIMIT 10
"""

PRICE_RATING_TERCILES = CATALOG_VIEWS + """
, both_set AS (SELECT price, rating FROM flat WHERE price IS NOT NULL AND rating IS NOT NULL)
, e AS (SELECT quantile_cont(price, 1.0 / 3) AS p1, quantile_cont(price, 2.0 / 3) AS p2,
               quantile_cont(rating, 1.0 / 3) AS r1, quantile_cont(rating, 2.0 / 3) AS r2 FROM both_set)
, t AS (
    SELECT CASE WHEN price <= p1 THEN 'Low' WHEN price <= p2 THEN 'Medium' ELSE 'High' END AS price_tercile,
           CASE WHEN rating <= r1 THEN 'Low' WHEN rating <= r2 THEN 'Medium' ELSE 'High' END AS rating_tercile
    FROM both_set, e
), labels AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) l(v))
SELECT a.v AS price_tercile, b.v AS rating_tercile,
       (SELECT count(*) FROM t WHERE t.price_tercile = a.v AND t.rating_tercile = b.v) AS product_count
FROM labels a, labels b
"""

LOW_STOCK_RESTOCK = CATALOG_VIEWS + """
SELECT id, title, stock, category, price,
       CAST(row_number() OVER (ORDER BY stock, id) AS INTEGER) AS restock_order
FROM flat WHERE stock < 10
"""

DISCOUNTED_LOW_RATED = CATALOG_VIEWS + """
SELECT id, title, discountPercentage, rating, price FROM flat
WHERE discountPercentage > 15 AND rating < 3
"""

OVERPRICED_AND_OVERSTOCKED = CATALOG_VIEWS + """
, q AS (SELECT quantile_cont(price, 0.75) AS pp, quantile_cont(stock, 0.75) AS ps FROM flat)
SELECT 'overpriced' AS kind, id, title, price, rating, stock FROM flat, q WHERE price > pp AND rating < 3
UNION ALL
SELECT 'overstocked', id, title, price, rating, stock FROM flat, q WHERE stock > ps
"""

UNREVIEWED_PRODUCTS = CATALOG_VIEWS + """
SELECT p.id AS id, p.title AS title, p.category AS category FROM products
WHERE coalesce(len(p.reviews), 0) = 0
"""


CATALOG_PRICE_HISTORY = """
WITH began AS (SELECT fetch_id, min(fetched_at) AS fetch_time FROM catalog_fetches GROUP BY fetch_id),
listed AS (
  SELECT fetch_id, page_no, page_id, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM catalog_fetches
),
ranked AS (
  SELECT p.id AS id, fetch_id, p.price AS price, p.stock AS stock,
    row_number() OVER (PARTITION BY p.id, fetch_id ORDER BY page_no DESC, page_id DESC, place DESC) AS choice
  FROM listed WHERE p.id IS NOT NULL
),
states AS (
  SELECT id, fetch_id, fetch_time, price, stock, lag(fetch_id) OVER w AS earlier, lag(price) OVER w AS old_price, lag(stock) OVER w AS old_stock
  FROM ranked JOIN began USING (fetch_id) WHERE choice = 1 WINDOW w AS (PARTITION BY id ORDER BY fetch_time, fetch_id)
)
SELECT id AS product_id, fetch_id, fetch_time AS changed_at, old_price AS previous_price, price, old_stock AS previous_stock, stock
FROM states WHERE earlier IS NOT NULL AND (price IS DISTINCT FROM old_price OR stock IS DISTINCT FROM old_stock)
"""

STOCK_RUNOUT_FORECAST = """
WITH began AS (SELECT fetch_id, min(fetched_at) AS fetch_time FROM catalog_fetches GROUP BY fetch_id),
listed AS (
  SELECT fetch_id, page_no, page_id, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM catalog_fetches
),
ranked AS (
  SELECT p.id AS id, fetch_id, p.price AS price, p.stock AS stock,
    row_number() OVER (PARTITION BY p.id, fetch_id ORDER BY page_no DESC, page_id DESC, place DESC) AS choice
  FROM listed WHERE p.id IS NOT NULL
),
states AS (
  SELECT id, fetch_time, fetch_id, stock, lag(stock) OVER w AS old_stock, last_value(stock) OVER (PARTITION BY id ORDER BY fetch_time, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_stock
  FROM ranked JOIN began USING (fetch_id) WHERE choice = 1 AND stock IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY fetch_time, fetch_id)
),
products AS (
  SELECT id AS product_id, max(fetch_time) AS last_seen_at, any_value(last_stock) AS stock,
    sum(CASE WHEN old_stock > stock THEN old_stock - stock ELSE 0 END)::BIGINT AS units_sold,
    (epoch_us(max(fetch_time)) - epoch_us(min(fetch_time))) / 86400000000.0::DOUBLE AS days_observed
  FROM states GROUP BY id
)
SELECT *, CASE WHEN units_sold > 0 AND days_observed > 0 THEN greatest(stock, 0) / (units_sold / days_observed) END AS days_left FROM products
"""
