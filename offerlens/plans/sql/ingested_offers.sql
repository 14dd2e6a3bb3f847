-- Distinct, cleaned offer rows with speed_mbps and validation_error (DuckDB).
-- Used as the common table expression of the other offer queries' SQL.
WITH distinct_rows AS (
    SELECT DISTINCT * FROM offer_observations
),
cleaned AS (
    SELECT
        obs_id, run_id, provider_id,
        lower(regexp_replace(provider, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS provider,
        page_key, card_pos,
        regexp_replace(plan_name, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS plan_name,
        regexp_replace(network_type, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS network_type,
        TRY_CAST(NULLIF(regexp_extract(speed, '(\d+)', 1), '') AS BIGINT) AS speed,
        TRY_CAST(NULLIF(regexp_extract(download_speed, '(\d+)', 1), '') AS BIGINT) AS download_speed,
        TRY_CAST(NULLIF(regexp_extract(upload_speed, '(\d+)', 1), '') AS BIGINT) AS upload_speed,
        TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price,
        TRY_CAST(NULLIF(regexp_replace(promo_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS promo_price,
        regexp_replace(promo_period, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS promo_period,
        regexp_replace(contract, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS contract,
        regexp_replace(source_url, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS source_url,
        scraped_at, ingested_at
    FROM distinct_rows
),
ingested AS (
    SELECT *,
        CAST(COALESCE(NULLIF(download_speed, 0), NULLIF(speed, 0), 0) AS DOUBLE) AS speed_mbps,
        CASE
            WHEN plan_name IS NULL OR plan_name = '' THEN 'Missing or empty plan_name'
            WHEN price IS NULL OR price = 0 THEN 'Missing price or monthly_price'
            WHEN COALESCE(NULLIF(speed, 0), download_speed) IS NULL THEN 'Missing speed, speed_label, or download_speed'
        END AS validation_error
    FROM cleaned
),
valid AS (
    SELECT *,
        CASE WHEN promo_price > 0 THEN promo_price ELSE COALESCE(price, 0) END AS effective_price
    FROM ingested WHERE validation_error IS NULL
)
