-- uses: match_definitions
SELECT namespace, run_id, server_id, region, md5(namespace || '/' || run_id || '/' || server_id) AS server_key
FROM match_definitions
GROUP BY ALL
