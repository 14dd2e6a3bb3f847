-- Provider key to registered id (0 when unknown) and name.
WITH keyed AS (
    SELECT DISTINCT obs_id, provider_id,
        lower(regexp_replace(provider, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS key
    FROM offer_observations
)
SELECT k.obs_id, k.key, COALESCE(r.provider_id, 0) AS resolved_id, r.provider_name,
       COALESCE(k.provider_id IS NOT NULL AND k.provider_id <> COALESCE(r.provider_id, 0), false) AS id_mismatch
FROM keyed k LEFT JOIN provider_registry r ON r.provider_key = k.key
