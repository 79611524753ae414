-- uses: match_definitions
SELECT DISTINCT *, md5(namespace || '/' || run_id || '/' || match_id || '/' || player_id) AS player_match_key
FROM (SELECT namespace, run_id, match_id, unnest(players) AS player_id FROM match_definitions)
