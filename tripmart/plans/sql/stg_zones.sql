SELECT DISTINCT ON (zone_id) zone_id, zone_name, borough
FROM zone_lookup
ORDER BY zone_name NULLS FIRST, borough NULLS FIRST
