"""Spark jobs that build layers, marts and reports from a data lake of geo-tagged social events."""

__version__ = "0.1.0"
