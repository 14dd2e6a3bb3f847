-- Current plans of enabled providers with their effective price (any non-null promo).
SELECT c.plan_id, p.provider_name, c.plan_name, c.network_type, c.speed_label AS speed_mbps,
       c.monthly_price, c.promo_price, c.last_checked,
       CAST(COALESCE(c.promo_price, c.monthly_price) AS DECIMAL(10,2)) AS effective_price
FROM current_plans c JOIN provider_registry p ON c.provider_id = p.provider_id
WHERE p.enabled
