-- Registered page whose URL equals the source URL exactly.
WITH o AS (SELECT DISTINCT obs_id, source_url, page_key FROM offer_observations),
reg AS (SELECT url, MIN(page_key) AS registry_key FROM page_registry GROUP BY url)
SELECT o.obs_id, o.source_url, reg.registry_key,
       COALESCE(reg.registry_key = o.page_key, false) AS matches_own
FROM o LEFT JOIN reg ON reg.url = o.source_url
