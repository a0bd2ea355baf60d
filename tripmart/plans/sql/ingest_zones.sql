SELECT zone_id, zone_name, borough
FROM zone_lookup
