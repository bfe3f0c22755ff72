"""Batch jobs that build and maintain the lake's layers, marts and state tables."""
