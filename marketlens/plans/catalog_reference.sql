-- The processed catalog computed directly in SQL (DuckDB dialect) from the
-- app_listings view: parse, derive, flag popular listings over all rows, then
-- keep the first row of each app_id. Used as an independent check of the
-- DataFrame pipeline; queries append their own SELECT after this WITH list.
WITH unified AS (
    SELECT listing_id AS _row_id, app_id, name, category, rating, rating_count, installs, price,
           content_rating, size, permissions, last_updated, android_version_min, description, reviews
    FROM app_listings
),
parsed AS (
    SELECT *,
        lower(replace(replace(installs, ',', ''), '+', '')) AS _irest,
        TRY_CAST(rating AS DOUBLE) AS _rating_d,
        TRY_CAST(rating_count AS DOUBLE) AS _count_d,
        translate(price, '$€£', '') AS _price_rest,
        TRY_CAST(nullif(regexp_extract(size, '(\d+\.?\d*)', 1), '') AS DOUBLE) AS size_mb
    FROM unified
),
numbers AS (
    SELECT *,
        CASE WHEN installs IS NULL OR installs = 'Free' THEN 0
             WHEN contains(_irest, 'k') THEN coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(replace(_irest, 'k', '') AS DOUBLE) * 1e3) THEN TRY_CAST(replace(_irest, 'k', '') AS DOUBLE) * 1e3 END) AS BIGINT), 0)
             WHEN contains(_irest, 'm') THEN coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(replace(_irest, 'm', '') AS DOUBLE) * 1e6) THEN TRY_CAST(replace(_irest, 'm', '') AS DOUBLE) * 1e6 END) AS BIGINT), 0)
             WHEN contains(_irest, 'b') THEN coalesce(TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(replace(_irest, 'b', '') AS DOUBLE) * 1e9) THEN TRY_CAST(replace(_irest, 'b', '') AS DOUBLE) * 1e9 END) AS BIGINT), 0)
             ELSE coalesce(TRY_CAST(regexp_extract(_irest, '(\d+)', 1) AS BIGINT), 0)
        END AS installs_n,
        CASE WHEN price IS NULL OR price IN ('Free', '0') THEN 0.0
             ELSE coalesce(TRY_CAST(regexp_extract(_price_rest, '(\d+\.?\d*)', 1) AS DOUBLE), 0.0)
        END AS price_n,
        CASE WHEN _rating_d IS NULL OR isnan(_rating_d) THEN 0.0 ELSE _rating_d END AS rating_n,
        coalesce(TRY_CAST(trunc(CASE WHEN _count_d IS NULL OR isnan(_count_d) THEN 0.0 ELSE _count_d END) AS BIGINT), 0) AS rating_count_n,
        CASE WHEN permissions IS NULL OR permissions = '' THEN []::VARCHAR[]
             ELSE list_filter(list_transform(regexp_split_to_array(permissions, '[,;|]'),
                                             lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
                              lambda x: x <> '')
        END AS permissions_l
    FROM parsed
),
featured AS (
    SELECT _row_id, app_id, name,
        coalesce(regexp_replace(upper(category), '^\s+|\s+$', '', 'g'), 'UNKNOWN') AS category,
        rating_n AS rating, rating_count_n AS rating_count, installs_n AS installs, price_n AS price,
        coalesce(content_rating, 'Unknown') AS content_rating, size, permissions_l AS permissions,
        last_updated, android_version_min, description, reviews,
        CAST(coalesce(length(description), 0) AS BIGINT) AS description_length,
        CAST(coalesce(len(regexp_extract_all(description, '\S+')), 0) AS BIGINT) AS description_word_count,
        coalesce(contains(lower(description), 'best'), false) AS desc_has_best,
        coalesce(contains(lower(description), 'top'), false) AS desc_has_top,
        coalesce(contains(lower(description), 'premium'), false) AS desc_has_premium,
        coalesce(contains(lower(description), 'pro'), false) AS desc_has_pro,
        coalesce(contains(lower(description), 'free'), false) AS desc_has_free,
        coalesce(contains(lower(description), 'easy'), false) AS desc_has_easy,
        coalesce(contains(lower(description), 'simple'), false) AS desc_has_simple,
        coalesce(contains(lower(description), 'fast'), false) AS desc_has_fast,
        coalesce(contains(lower(description), 'secure'), false) AS desc_has_secure,
        coalesce(contains(lower(description), 'offline'), false) AS desc_has_offline,
        coalesce(contains(lower(description), 'online'), false) AS desc_has_online,
        coalesce(contains(lower(description), 'new'), false) AS desc_has_new,
        coalesce(contains(lower(description), 'updated'), false) AS desc_has_updated,
        (price_n = 0 AND installs_n > 10000) AS has_inapp,
        coalesce(category IN ('GAME', 'ARCADE', 'PUZZLE', 'STRATEGY', 'SIMULATION'), false) AS is_game,
        coalesce(content_rating IN ('Everyone', 'Everyone 10+'), false) AS is_family_friendly,
        installs_n >= (SELECT quantile_cont(installs_n, 0.8) FROM numbers) AS is_popular,
        (rating_n >= 4 AND rating_count_n >= 100) AS is_highly_rated,
        size_mb,
        coalesce(size_mb > 100, false) AS is_large_app,
        CAST(len(permissions_l) AS BIGINT) AS permission_count,
        len(list_intersect(permissions_l, ['CAMERA', 'LOCATION', 'MICROPHONE', 'CONTACTS', 'SMS'])) > 0 AS has_sensitive_permissions,
        CASE WHEN installs_n <= 100000 THEN 'Low' WHEN installs_n <= 1000000 THEN 'Medium' ELSE 'High' END AS popularity_class
    FROM numbers
),
processed AS (
    SELECT * FROM featured
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY _row_id) = 1
)
