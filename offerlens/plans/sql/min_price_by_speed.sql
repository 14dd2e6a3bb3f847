-- Lowest stored regular price per exact speed label.
SELECT speed_label, MIN(monthly_price) AS min_price FROM current_plans GROUP BY speed_label
