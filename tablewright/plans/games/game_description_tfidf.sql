-- Unit-length tf-idf weights over the 300 most frequent labelled terms.
WITH tok AS (
    SELECT id, average_user_rating IS NOT NULL AS is_labelled,
           unnest(regexp_extract_all(lower(coalesce(description, '')), '[\pL\pN_]{2,}')) AS term
    FROM games
), tf AS (
    SELECT id, is_labelled, term, count(*) AS tf FROM tok
    WHERE term NOT IN ('the', 'and', 'of', 'with', 'your', 'for', 'in', 'to')
    GROUP BY 1, 2, 3
), vocab AS (
    SELECT term, ln((1 + (SELECT count(*) FROM games WHERE average_user_rating IS NOT NULL)) / (1 + count(*))) + 1 AS idf
    FROM tf WHERE is_labelled GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 300
), w AS (
    SELECT tf.id, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (term)
)
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM w
