"""Mobility analytics: user locations, home cities and travel patterns."""
