-- First offer per run, page, name, price and download speed; how many others it replaces.
SELECT MIN(obs_id) AS obs_id, run_id, page_key, plan_name, price, download_speed, COUNT(*) - 1 AS dropped
FROM valid GROUP BY run_id, page_key, plan_name, price, download_speed
