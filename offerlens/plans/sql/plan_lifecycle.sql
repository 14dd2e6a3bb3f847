-- Per plan: first and last run, runs seen, price moves between seen runs, price range.
WITH timeline AS (
    SELECT provider, plan_name, speed_mbps, run_id, MIN(price) AS min_price, MAX(price) AS max_price
    FROM valid GROUP BY ALL
),
moves AS (
    SELECT *, CASE WHEN LAG(min_price) OVER w IS NOT NULL
                    AND min_price IS DISTINCT FROM LAG(min_price) OVER w THEN 1 ELSE 0 END AS moved
    FROM timeline
    WINDOW w AS (PARTITION BY provider, plan_name, speed_mbps ORDER BY run_id)
)
SELECT provider, plan_name, speed_mbps, MIN(run_id) AS first_run, MAX(run_id) AS last_run,
       COUNT(*) AS runs_seen, SUM(moved) AS price_moves,
       MIN(min_price) AS lowest_price, MAX(max_price) AS highest_price
FROM moves GROUP BY ALL
