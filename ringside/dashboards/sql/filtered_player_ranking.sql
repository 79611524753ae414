-- uses: match_leaderboard
SELECT *, row_number() OVER (ORDER BY score DESC, wins DESC, kills DESC, player_id) AS rank
FROM (
    SELECT player_id, count(*) AS matches, sum(COLUMNS(['kills', 'damage', 'wins', 'score']))::BIGINT
    FROM match_leaderboard
    WHERE namespace = 'live' AND region IN ('north-1', 'coast-2') AND map IN ('Cinder Flats', 'Glass Delta')
        AND started_at BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-11 18:00:00+00'
    GROUP BY player_id
)
