"""tierbook: loyalty-points analytics on Spark.

Reads loyalty activity exports, archived customer totals and a typed activity
feed; computes customer totals, status tiers and tier reports; and keeps
merged tables current in batch and streaming jobs. Every step is a DataFrame
transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
