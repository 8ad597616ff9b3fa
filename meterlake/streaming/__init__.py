"""Structured Streaming jobs. Each ``start_*`` function returns the running query.

Meters upload days of backlog after an outage, and those readings are billed like any others. A watermark would
drop them, so none of these jobs sets one. State with one row per meter or minute is kept in Spark's state store.
Historical state that late data can revise is kept in partitioned tables: each micro-batch appends where possible,
and otherwise rewrites only the affected hourly or daily partitions. Every job can be stopped at any point and
restarted from the same checkpoint directory without losing or duplicating rows.
"""
