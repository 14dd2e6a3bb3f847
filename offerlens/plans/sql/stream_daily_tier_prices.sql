-- Daily lowest effective price per speed tier over rows ingested at most three days after their day ends.
WITH tiered AS (
    SELECT *, date_trunc('day', scraped_at) AS window_start,
        CASE
            WHEN speed_mbps >= 0 AND speed_mbps <= 15 THEN 'basic'
            WHEN speed_mbps >= 16 AND speed_mbps <= 30 THEN 'standard'
            WHEN speed_mbps >= 31 AND speed_mbps <= 60 THEN 'boost'
            WHEN speed_mbps >= 61 AND speed_mbps <= 150 THEN 'fast'
            WHEN speed_mbps >= 151 AND speed_mbps <= 300 THEN 'superfast'
            WHEN speed_mbps >= 301 AND speed_mbps <= 600 THEN 'ultrafast'
            WHEN speed_mbps >= 601 AND speed_mbps <= 1000 THEN 'hyper'
            WHEN speed_mbps >= 1001 AND speed_mbps <= 99999 THEN 'mega'
            ELSE 'unknown'
        END AS tier
    FROM valid
)
SELECT window_start, tier, COUNT(*) AS offers, MIN(effective_price) AS min_effective,
       arg_min_null(provider, (effective_price, obs_id)) AS cheapest_provider
FROM tiered
WHERE tier <> 'unknown' AND ingested_at <= window_start + INTERVAL 4 DAY
GROUP BY window_start, tier
