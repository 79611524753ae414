-- uses: server_samples, match_definitions
SELECT s.*, region
FROM server_samples AS s JOIN match_definitions USING (namespace, run_id, match_id)
WHERE namespace = 'live'
