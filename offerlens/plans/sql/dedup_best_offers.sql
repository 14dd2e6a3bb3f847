-- Fastest offer per run, page, name and price (ties to the first), at the key's first position.
SELECT run_id, page_key, plan_name, price,
       arg_max_null(obs_id, (COALESCE(download_speed, 0), -obs_id)) AS obs_id,
       arg_max_null(download_speed, (COALESCE(download_speed, 0), -obs_id)) AS download_speed,
       MIN(obs_id) AS position
FROM valid GROUP BY run_id, page_key, plan_name, price
