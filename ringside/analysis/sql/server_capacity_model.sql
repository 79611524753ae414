-- uses: regional_samples
SELECT region, count(*) AS samples, intercept, cpu_per_player,
    sqrt(avg((cpu_pct - intercept - cpu_per_player * online_players) ** 2)) AS rmse,
    intercept + 100 * cpu_per_player AS cpu_at_100_players
FROM regional_samples LEFT JOIN (
    SELECT region, regr_intercept(cpu_pct, online_players) AS intercept,
        regr_slope(cpu_pct, online_players) AS cpu_per_player
    FROM regional_samples
    WHERE NOT incident
    GROUP BY region
    HAVING count(DISTINCT online_players) >= 2
) USING (region)
WHERE NOT incident
GROUP BY region, intercept, cpu_per_player
