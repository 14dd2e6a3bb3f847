-- Rows lost per run, provider and validation error, with their share of the run's rows.
SELECT q.run_id, q.provider, q.validation_error, q.rows,
       q.rows / t.total AS share
FROM (
    SELECT run_id, provider, validation_error, COUNT(*) AS rows
    FROM ingested WHERE validation_error IS NOT NULL GROUP BY ALL
) q
JOIN (SELECT run_id, provider, COUNT(*) AS total FROM ingested GROUP BY ALL) t
  ON q.run_id = t.run_id AND q.provider IS NOT DISTINCT FROM t.provider
