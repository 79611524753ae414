SELECT placement,
    coalesce(points, CASE placement WHEN 1 THEN 10 WHEN 2 THEN 6 WHEN 3 THEN 5 ELSE if(placement <= 10, 2, 0) END)
        AS points,
    placement_points.points IS NULL AS added,
    coalesce((SELECT kill_points FROM score_settings WHERE singleton), 1) AS kill_points
FROM placement_points FULL JOIN range(1, 101) AS places (placement) USING (placement)
