-- The rows of `named_zones` with their airport flag. The list holds the names of the airport zones.
SELECT *, list_contains(['JFK Airport', 'LaGuardia Airport', 'Newark Airport'], zone_name) IS TRUE AS is_airport
FROM named_zones
