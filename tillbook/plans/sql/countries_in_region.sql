SELECT g.country
FROM geo_lookup g
WHERE g.region = 'NA'
ORDER BY g.country DESC NULLS LAST
LIMIT 10
