-- uses: new_rejections
FROM new_rejections UNION ALL BY NAME SELECT * EXCLUDE (processed_at) FROM rejections
