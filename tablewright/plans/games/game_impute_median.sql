-- Missing features filled with their median over labelled games.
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
, med AS (SELECT
    median(CAST(is_free AS DOUBLE)) FILTER (WHERE is_labelled) AS is_free,
    median(CAST(iap_count AS DOUBLE)) FILTER (WHERE is_labelled) AS iap_count,
    median(CAST(iap_avg AS DOUBLE)) FILTER (WHERE is_labelled) AS iap_avg,
    median(CAST(size_mb AS DOUBLE)) FILTER (WHERE is_labelled) AS size_mb,
    median(CAST(lang_count AS DOUBLE)) FILTER (WHERE is_labelled) AS lang_count,
    median(CAST(app_age_days AS DOUBLE)) FILTER (WHERE is_labelled) AS app_age_days,
    median(CAST(desc_length AS DOUBLE)) FILTER (WHERE is_labelled) AS desc_length,
    median(CAST(age_num AS DOUBLE)) FILTER (WHERE is_labelled) AS age_num,
    median(CAST(log_rating_count AS DOUBLE)) FILTER (WHERE is_labelled) AS log_rating_count
  FROM feats)
SELECT f.id
     , coalesce(CAST(f.is_free AS DOUBLE), med.is_free) AS is_free
     , coalesce(CAST(f.iap_count AS DOUBLE), med.iap_count) AS iap_count
     , coalesce(CAST(f.iap_avg AS DOUBLE), med.iap_avg) AS iap_avg
     , coalesce(CAST(f.size_mb AS DOUBLE), med.size_mb) AS size_mb
     , coalesce(CAST(f.lang_count AS DOUBLE), med.lang_count) AS lang_count
     , coalesce(CAST(f.app_age_days AS DOUBLE), med.app_age_days) AS app_age_days
     , coalesce(CAST(f.desc_length AS DOUBLE), med.desc_length) AS desc_length
     , coalesce(CAST(f.age_num AS DOUBLE), med.age_num) AS age_num
     , coalesce(CAST(f.log_rating_count AS DOUBLE), med.log_rating_count) AS log_rating_count
FROM feats f, med
