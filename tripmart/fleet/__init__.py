"""Fleet analytics on trip data: load, wait times, ride pooling and the zone network."""
