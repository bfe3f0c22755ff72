"""Structured Streaming jobs that incrementally update stored tables.

Except for the alerts, these jobs accept arbitrarily late and out-of-order data, so a watermark could never evict
their state. They therefore keep state in their own Parquet tables instead of Spark's state store, with each
micro-batch adding its pre-aggregated rows.
"""
