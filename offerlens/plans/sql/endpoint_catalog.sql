-- Per provider and URL: probes, whether any answered JSON, status of the latest probe.
SELECT e.provider_id, r.provider_key, e.url, COUNT(*) AS probes,
       bool_or(COALESCE(e.has_json, false)) AS answered_json,
       CAST(arg_max(e.status, (e.probed_at, e.probe_id)) AS INTEGER) AS last_status
FROM endpoint_probes e LEFT JOIN provider_registry r ON e.provider_id = r.provider_id
GROUP BY e.provider_id, r.provider_key, e.url
