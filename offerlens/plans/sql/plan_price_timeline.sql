-- Per plan and run: offers, lowest and highest price, lowest effective price.
SELECT provider, plan_name, speed_mbps, run_id, COUNT(*) AS offers,
       MIN(price) AS min_price, MAX(price) AS max_price, MIN(effective_price) AS min_effective
FROM valid GROUP BY ALL
