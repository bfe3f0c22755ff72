"""Column expressions for spherical geometry, UTC and local timestamps, and event fields."""
