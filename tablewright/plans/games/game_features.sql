-- Numeric features of each game.
WITH iap AS (
    SELECT id, list_filter(list_transform(string_split(coalesce(in_app_purchases, ''), ','),
                                          lambda x: TRY_CAST(trim(x) AS DOUBLE)), lambda x: x IS NOT NULL AND NOT isnan(x)) AS prices
    FROM games
), feats AS (
    SELECT g.id,
           CAST(CASE WHEN g.price = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_free,
           CAST(len(i.prices) AS INTEGER) AS iap_count,
           CASE WHEN len(i.prices) > 0 THEN list_sum(i.prices) / len(i.prices) ELSE 0.0 END AS iap_avg,
           g.size / 1048576 AS size_mb,
           CAST(len(string_split(coalesce(g.languages, ''), ',')) AS INTEGER) AS lang_count,
           CAST(date_diff('day', CAST(try_strptime(g.original_release_date, '%d/%m/%Y') AS DATE),
                          CAST(try_strptime(g.current_version_release_date, '%d/%m/%Y') AS DATE)) AS INTEGER) AS app_age_days,
           CAST(length(coalesce(g.description, '')) AS INTEGER) AS desc_length,
           TRY_CAST(replace(g.age_rating, '+', '') AS DOUBLE) AS age_num,
           ln(1 + g.user_rating_count) AS log_rating_count,
           g.average_user_rating IS NOT NULL AS is_labelled
    FROM games g JOIN iap i ON i.id = g.id
)
SELECT id, is_free, iap_count, iap_avg, size_mb, lang_count, app_age_days, desc_length, age_num, log_rating_count FROM feats
