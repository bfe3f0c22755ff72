"""Activity, audience and geospatial reports for zones, districts and grid cells."""
